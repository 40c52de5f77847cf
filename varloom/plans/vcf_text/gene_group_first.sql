SELECT sample_id, replace(coalesce(gene, ''), '.', '') AS gene_key,
       first(coalesce(gene, '.') ORDER BY file_path, line_no, effect_no) AS gene,
       first(geneid ORDER BY file_path, line_no, effect_no) AS ensg
FROM vcf_effects
GROUP BY 1, 2
