SELECT file_path, line_no, sample_id,
       f[1] AS chrom, f[2] AS pos, f[3] AS id, f[4] AS ref, f[5] AS alt, f[6] AS in_1000g,
       f[7] AS cosmic, f[8] AS db, f[9] AS nhlbi, f[10] AS callers_count, f[11] AS seurat,
       f[12] AS mutect, f[13] AS strelka, f[14] AS rna_ref_count, f[15] AS rna_alt_count,
       f[16] AS rna_alt_freq, f[17] AS gen0_ad0, f[18] AS gen0_ad1, f[19] AS gen0_ar,
       f[20] AS gen0_dp, f[21] AS gen1_ad0, f[22] AS gen1_ad1, f[23] AS gen1_ar, f[24] AS gen1_dp,
       f[25] AS dbnsfp_gerp___rs, f[26] AS dbnsfp_lrt_score, f[27] AS dbnsfp_mutationassessor_score,
       f[28] AS dbnsfp_fathmm_score, f[29] AS dbnsfp_gerp___nr, f[30] AS dbnsfp_cadd_raw,
       f[31] AS dbnsfp_mutationtaster_score, f[32] AS dbnsfp_cadd_raw_rankscore,
       f[33] AS dbnsfp_cadd_phred, f[34] AS dbnsfp_metasvm_score, f[35] AS dbnsfp_metasvm_rankscore,
       f[36] AS dbnsfp_metasvm_pred, f[37] AS dbnsfp_metalr_score, f[38] AS dbnsfp_metalr_rankscore,
       f[39] AS dbnsfp_metalr_pred, f[40] AS dbnsfp_reliability_index,
       f[41] AS dbnsfp_interpro_domain, f[42] AS dbnsfp_polyphen2_hdiv_score,
       f[43] AS dbnsfp_sift_score, f[44] AS dbnsfp_polyphen2_hvar_score,
       f[45] AS dbnsfp_polyphen2_hvar_pred, f[46] AS ann_allele, f[47] AS ann_effect,
       f[48] AS ann_impact, f[49] AS ann_gene, f[50] AS ann_geneid, f[51] AS ann_feature,
       f[52] AS ann_featureid, f[53] AS ann_biotype, f[54] AS ann_rank, f[55] AS ann_hgvs_c,
       f[56] AS ann_hgvs_p, f[57] AS ann_cdna_pos, f[58] AS ann_cdna_len, f[59] AS ann_cds_pos,
       f[60] AS ann_cds_len, f[61] AS ann_aa_pos, f[62] AS ann_aa_len, f[63] AS ann_distance,
       f[64] AS ann_errors, f[65] AS lof_gene, f[66] AS lof_geneid, f[67] AS lof_numtr,
       f[68] AS lof_perc
FROM (
    SELECT *, [nullif(nullif(v, ''), '.') FOR v IN string_split(line, chr(9))] AS f
    FROM extract_lines
)
WHERE layout = 'variant' AND line_no > 1 AND len(f) = 68
