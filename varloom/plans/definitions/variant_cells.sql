-- The 68 cells of each record.
WITH joined AS (
    SELECT file_path, line_no, list(part ORDER BY effect_no) AS parts
    FROM vcf_annotation_texts
    GROUP BY ALL
), listed AS (
    SELECT *, [array_to_string([coalesce(p[i], '.') FOR p IN parts], ',')
               FOR i IN range(1, 20)] AS ann
    FROM joined
)
SELECT c.* EXCLUDE (cosmic_c, cosmic_nc, lof_gene, lof_geneid, lof_numtr, lof_perc),
       coalesce(ann[1], '.') AS ann_allele,
       coalesce(ann[2], '.') AS ann_effect,
       coalesce(ann[3], '.') AS ann_impact,
       coalesce(ann[4], '.') AS ann_gene,
       coalesce(ann[5], '.') AS ann_geneid,
       coalesce(ann[6], '.') AS ann_feature,
       coalesce(ann[7], '.') AS ann_featureid,
       coalesce(ann[8], '.') AS ann_biotype,
       coalesce(ann[9], '.') AS ann_rank,
       coalesce(ann[10], '.') AS ann_hgvs_c,
       coalesce(ann[11], '.') AS ann_hgvs_p,
       coalesce(ann[12], '.') AS ann_cdna_pos,
       coalesce(ann[13], '.') AS ann_cdna_len,
       coalesce(ann[14], '.') AS ann_cds_pos,
       coalesce(ann[15], '.') AS ann_cds_len,
       coalesce(ann[16], '.') AS ann_aa_pos,
       coalesce(ann[17], '.') AS ann_aa_len,
       coalesce(ann[18], '.') AS ann_distance,
       coalesce(ann[19], '.') AS ann_errors,
       lof_gene, lof_geneid, lof_numtr, lof_perc
FROM vcf_cells c LEFT JOIN listed USING (file_path, line_no)
