-- The 69 cells of each effect row.
SELECT file_path, line_no, coalesce(effect_no, 0) AS effect_no,
       c.* EXCLUDE (file_path, line_no, cosmic, lof_gene, lof_geneid, lof_numtr, lof_perc),
       coalesce(part[1], '.') AS ann_allele,
       coalesce(part[2], '.') AS ann_effect,
       coalesce(part[3], '.') AS ann_impact,
       coalesce(part[4], '.') AS ann_gene,
       coalesce(part[5], '.') AS ann_geneid,
       coalesce(part[6], '.') AS ann_feature,
       coalesce(part[7], '.') AS ann_featureid,
       coalesce(part[8], '.') AS ann_biotype,
       coalesce(part[9], '.') AS ann_rank,
       coalesce(part[10], '.') AS ann_hgvs_c,
       coalesce(part[11], '.') AS ann_hgvs_p,
       coalesce(part[12], '.') AS ann_cdna_pos,
       coalesce(part[13], '.') AS ann_cdna_len,
       coalesce(part[14], '.') AS ann_cds_pos,
       coalesce(part[15], '.') AS ann_cds_len,
       coalesce(part[16], '.') AS ann_aa_pos,
       coalesce(part[17], '.') AS ann_aa_len,
       coalesce(part[18], '.') AS ann_distance,
       coalesce(part[19], '.') AS ann_errors,
       lof_gene, lof_geneid, lof_numtr, lof_perc
FROM vcf_cells c LEFT JOIN vcf_annotation_texts USING (file_path, line_no)
