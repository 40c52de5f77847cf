SELECT file_path, f.sample_id,
       count(DISTINCT line_no) AS record_count,
       count(line_no) AS effect_count,
       count(DISTINCT coalesce(gene, '.')) FILTER (line_no IS NOT NULL) AS gene_count
FROM vcf_files f LEFT JOIN vcf_effects USING (file_path)
GROUP BY ALL
