SELECT sample_id, e.gene, ordinal, ensg, effect, chrom, pos, id, ref, alt, callers_count, gen1_ar,
       l.geneid AS lof_geneid, annotation_count
FROM vcf_entries e
JOIN (
    SELECT file_path, line_no, max(effect_no) AS annotation_count FROM vcf_effects GROUP BY ALL
) USING (file_path, line_no)
LEFT JOIN (SELECT * FROM vcf_losses WHERE lof_no = 1) l USING (file_path, line_no)
