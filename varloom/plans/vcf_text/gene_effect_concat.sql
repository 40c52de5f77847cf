SELECT sample_id, coalesce(gene, '.') AS gene,
       string_agg(coalesce(effect, '.'), ',' ORDER BY file_path, line_no, effect_no) AS effect
FROM vcf_effects
GROUP BY 1, 2
