-- The cells of a flat table, except for those of annotations.
WITH losses AS (
    SELECT file_path, line_no,
           string_agg(coalesce(part[1], '.'), ',' ORDER BY lof_no) AS gene,
           string_agg(coalesce(part[2], '.'), ',' ORDER BY lof_no) AS geneid,
           string_agg(coalesce(part[3], '.'), ',' ORDER BY lof_no) AS numtr,
           string_agg(coalesce(part[4], '.'), ',' ORDER BY lof_no) AS perc
    FROM vcf_losses
    GROUP BY ALL
)
SELECT file_path, line_no,
       coalesce(field[1], '.') AS chrom,
       coalesce(field[2], '.') AS pos,
       coalesce(field[3], '.') AS id,
       coalesce(field[4], '.') AS ref,
       coalesce(field[5], '.') AS alt,
       coalesce(map_contains(info, '1000G')::VARCHAR, '.') AS in_1000g,
       coalesce(map_contains(info, 'COSMIC')::VARCHAR, '.') AS cosmic,
       coalesce(map_contains(info, 'COSMIC_C')::VARCHAR, '.') AS cosmic_c,
       coalesce(map_contains(info, 'COSMIC_NC')::VARCHAR, '.') AS cosmic_nc,
       coalesce(map_contains(info, 'DB')::VARCHAR, '.') AS db,
       coalesce(map_contains(info, 'NHLBI')::VARCHAR, '.') AS nhlbi,
       coalesce(info['CALLERS_COUNT'], '.') AS callers_count,
       coalesce(map_contains(info, 'SEURAT')::VARCHAR, '.') AS seurat,
       coalesce(map_contains(info, 'MUTECT')::VARCHAR, '.') AS mutect,
       coalesce(map_contains(info, 'STRELKA')::VARCHAR, '.') AS strelka,
       coalesce(info['RNA_REF_COUNT'], '.') AS rna_ref_count,
       coalesce(info['RNA_ALT_COUNT'], '.') AS rna_alt_count,
       coalesce(info['RNA_ALT_FREQ'], '.') AS rna_alt_freq,
       coalesce(nullif(string_split(normal['AD'], ',')[1], ''), '.') AS gen0_ad0,
       coalesce(nullif(string_split(normal['AD'], ',')[2], ''), '.') AS gen0_ad1,
       coalesce(normal['AR'], '.') AS gen0_ar,
       coalesce(normal['DP'], '.') AS gen0_dp,
       coalesce(nullif(string_split(tumor['AD'], ',')[1], ''), '.') AS gen1_ad0,
       coalesce(nullif(string_split(tumor['AD'], ',')[2], ''), '.') AS gen1_ad1,
       coalesce(tumor['AR'], '.') AS gen1_ar,
       coalesce(tumor['DP'], '.') AS gen1_dp,
       coalesce(info['dbNSFP_GERP___RS'], '.') AS dbnsfp_gerp___rs,
       coalesce(info['dbNSFP_LRT_score'], '.') AS dbnsfp_lrt_score,
       coalesce(info['dbNSFP_MutationAssessor_score'], '.') AS dbnsfp_mutationassessor_score,
       coalesce(info['dbNSFP_FATHMM_score'], '.') AS dbnsfp_fathmm_score,
       coalesce(info['dbNSFP_GERP___NR'], '.') AS dbnsfp_gerp___nr,
       coalesce(info['dbNSFP_CADD_raw'], '.') AS dbnsfp_cadd_raw,
       coalesce(info['dbNSFP_MutationTaster_score'], '.') AS dbnsfp_mutationtaster_score,
       coalesce(info['dbNSFP_CADD_raw_rankscore'], '.') AS dbnsfp_cadd_raw_rankscore,
       coalesce(info['dbNSFP_CADD_phred'], '.') AS dbnsfp_cadd_phred,
       coalesce(info['dbNSFP_MetaSVM_score'], '.') AS dbnsfp_metasvm_score,
       coalesce(info['dbNSFP_MetaSVM_rankscore'], '.') AS dbnsfp_metasvm_rankscore,
       coalesce(info['dbNSFP_MetaSVM_pred'], '.') AS dbnsfp_metasvm_pred,
       coalesce(info['dbNSFP_MetaLR_score'], '.') AS dbnsfp_metalr_score,
       coalesce(info['dbNSFP_MetaLR_rankscore'], '.') AS dbnsfp_metalr_rankscore,
       coalesce(info['dbNSFP_MetaLR_pred'], '.') AS dbnsfp_metalr_pred,
       coalesce(info['dbNSFP_Reliability_index'], '.') AS dbnsfp_reliability_index,
       coalesce(info['dbNSFP_Interpro_domain'], '.') AS dbnsfp_interpro_domain,
       coalesce(info['dbNSFP_Polyphen2_HDIV_score'], '.') AS dbnsfp_polyphen2_hdiv_score,
       coalesce(info['dbNSFP_SIFT_score'], '.') AS dbnsfp_sift_score,
       coalesce(info['dbNSFP_Polyphen2_HVAR_score'], '.') AS dbnsfp_polyphen2_hvar_score,
       coalesce(info['dbNSFP_Polyphen2_HVAR_pred'], '.') AS dbnsfp_polyphen2_hvar_pred,
       coalesce(gene, '.') AS lof_gene,
       coalesce(geneid, '.') AS lof_geneid,
       coalesce(numtr, '.') AS lof_numtr,
       coalesce(perc, '.') AS lof_perc
FROM vcf_records LEFT JOIN losses USING (file_path, line_no)
