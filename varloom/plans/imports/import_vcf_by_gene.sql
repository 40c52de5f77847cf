SELECT sample_id, coalesce(gene, '.') AS gene,
       first(geneid ORDER BY file_path, line_no, effect_no) AS ensg,
       string_agg(coalesce(effect, '.'), ',' ORDER BY file_path, line_no, effect_no) AS effect,
       list(pos ORDER BY file_path, line_no, effect_no) AS positions,
       count(*) AS snv_count
FROM vcf_effects
GROUP BY 1, 2
