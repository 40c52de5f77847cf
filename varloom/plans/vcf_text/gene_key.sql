SELECT file_path, line_no, effect_no, coalesce(gene, '.') AS gene,
       replace(coalesce(gene, ''), '.', '') AS gene_key
FROM vcf_effects
