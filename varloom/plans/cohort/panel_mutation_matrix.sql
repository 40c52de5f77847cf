SELECT s.sample_id, g.gene,
       count(DISTINCT (chrom, pos, ref, alt)) FILTER (pos IS NOT NULL) AS site_count,
       first(impact ORDER BY severity) FILTER (severity > 0) AS worst_impact,
       first(effect ORDER BY severity, effect NULLS LAST) FILTER (severity > 0) AS worst_effect
FROM tumor_samples s
JOIN (SELECT DISTINCT gene FROM gene_panels WHERE panel = 'key_genes') g ON g.gene IS NOT NULL
LEFT JOIN (
    SELECT *, list_position(['HIGH', 'MODERATE', 'LOW', 'MODIFIER'], impact) AS severity
    FROM annotations
) a ON a.sample_id = s.sample_id AND a.gene = g.gene
GROUP BY s.sample_id, g.gene
