-- VCF records with the typed values that occur once per record.
SELECT file_path, line_no, sample_id, line,
       field[1] AS chrom,
       TRY_CAST(regexp_extract(field[2], '^[+-]?[0-9]+$') AS BIGINT) AS pos,
       field[3] AS id,
       field[4] AS ref,
       field[5] AS alt,
       map_contains(info, '1000G') AS in_1000g,
       map_contains(info, 'COSMIC') AS cosmic,
       map_contains(info, 'COSMIC_C') AS cosmic_c,
       map_contains(info, 'COSMIC_NC') AS cosmic_nc,
       map_contains(info, 'DB') AS db,
       map_contains(info, 'NHLBI') AS nhlbi,
       TRY_CAST(regexp_extract(info['CALLERS_COUNT'], '^[+-]?[0-9]+$') AS INT) AS callers_count,
       map_contains(info, 'SEURAT') AS seurat,
       map_contains(info, 'MUTECT') AS mutect,
       map_contains(info, 'STRELKA') AS strelka,
       TRY_CAST(regexp_extract(info['RNA_REF_COUNT'], '^[+-]?[0-9]+$') AS INT) AS rna_ref_count,
       TRY_CAST(regexp_extract(info['RNA_ALT_COUNT'], '^[+-]?[0-9]+$') AS INT) AS rna_alt_count,
       TRY_CAST(regexp_extract(info['RNA_ALT_FREQ'], '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
           AS rna_alt_freq,
       TRY_CAST(regexp_extract(string_split(normal['AD'], ',')[1], '^[+-]?[0-9]+$') AS INT)
           AS gen0_ad0,
       TRY_CAST(regexp_extract(string_split(normal['AD'], ',')[2], '^[+-]?[0-9]+$') AS INT)
           AS gen0_ad1,
       TRY_CAST(regexp_extract(normal['AR'], '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
           AS gen0_ar,
       TRY_CAST(regexp_extract(normal['DP'], '^[+-]?[0-9]+$') AS INT) AS gen0_dp,
       TRY_CAST(regexp_extract(string_split(tumor['AD'], ',')[1], '^[+-]?[0-9]+$') AS INT)
           AS gen1_ad0,
       TRY_CAST(regexp_extract(string_split(tumor['AD'], ',')[2], '^[+-]?[0-9]+$') AS INT)
           AS gen1_ad1,
       TRY_CAST(regexp_extract(tumor['AR'], '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
           AS gen1_ar,
       TRY_CAST(regexp_extract(tumor['DP'], '^[+-]?[0-9]+$') AS INT) AS gen1_dp,
       [TRY_CAST(regexp_extract(x, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR x IN string_split(info['dbNSFP_GERP___RS'], ',')]
           AS dbnsfp_gerp___rs,
       [TRY_CAST(regexp_extract(x, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR x IN string_split(info['dbNSFP_LRT_score'], ',')]
           AS dbnsfp_lrt_score,
       [TRY_CAST(regexp_extract(x, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR x IN string_split(info['dbNSFP_MutationAssessor_score'], ',')]
           AS dbnsfp_mutationassessor_score,
       [TRY_CAST(regexp_extract(x, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR x IN string_split(info['dbNSFP_FATHMM_score'], ',')]
           AS dbnsfp_fathmm_score,
       [TRY_CAST(regexp_extract(x, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR x IN string_split(info['dbNSFP_GERP___NR'], ',')]
           AS dbnsfp_gerp___nr,
       [TRY_CAST(regexp_extract(x, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR x IN string_split(info['dbNSFP_CADD_raw'], ',')]
           AS dbnsfp_cadd_raw,
       [TRY_CAST(regexp_extract(x, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR x IN string_split(info['dbNSFP_MutationTaster_score'], ',')]
           AS dbnsfp_mutationtaster_score,
       [TRY_CAST(regexp_extract(x, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR x IN string_split(info['dbNSFP_CADD_raw_rankscore'], ',')]
           AS dbnsfp_cadd_raw_rankscore,
       [TRY_CAST(regexp_extract(x, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR x IN string_split(info['dbNSFP_CADD_phred'], ',')]
           AS dbnsfp_cadd_phred,
       [TRY_CAST(regexp_extract(x, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR x IN string_split(info['dbNSFP_MetaSVM_score'], ',')]
           AS dbnsfp_metasvm_score,
       [TRY_CAST(regexp_extract(x, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR x IN string_split(info['dbNSFP_MetaSVM_rankscore'], ',')]
           AS dbnsfp_metasvm_rankscore,
       [nullif(nullif(x, ''), '.') FOR x IN string_split(info['dbNSFP_MetaSVM_pred'], ',')]
           AS dbnsfp_metasvm_pred,
       [TRY_CAST(regexp_extract(x, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR x IN string_split(info['dbNSFP_MetaLR_score'], ',')]
           AS dbnsfp_metalr_score,
       [TRY_CAST(regexp_extract(x, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR x IN string_split(info['dbNSFP_MetaLR_rankscore'], ',')]
           AS dbnsfp_metalr_rankscore,
       [nullif(nullif(x, ''), '.') FOR x IN string_split(info['dbNSFP_MetaLR_pred'], ',')]
           AS dbnsfp_metalr_pred,
       [TRY_CAST(regexp_extract(x, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR x IN string_split(info['dbNSFP_Reliability_index'], ',')]
           AS dbnsfp_reliability_index,
       [nullif(nullif(x, ''), '.') FOR x IN string_split(info['dbNSFP_Interpro_domain'], ',')]
           AS dbnsfp_interpro_domain,
       [TRY_CAST(regexp_extract(x, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR x IN string_split(info['dbNSFP_Polyphen2_HDIV_score'], ',')]
           AS dbnsfp_polyphen2_hdiv_score,
       [TRY_CAST(regexp_extract(x, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR x IN string_split(info['dbNSFP_SIFT_score'], ',')]
           AS dbnsfp_sift_score,
       [TRY_CAST(regexp_extract(x, '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE)
        FOR x IN string_split(info['dbNSFP_Polyphen2_HVAR_score'], ',')]
           AS dbnsfp_polyphen2_hvar_score,
       [nullif(nullif(x, ''), '.') FOR x IN string_split(info['dbNSFP_Polyphen2_HVAR_pred'], ',')]
           AS dbnsfp_polyphen2_hvar_pred
FROM vcf_records
