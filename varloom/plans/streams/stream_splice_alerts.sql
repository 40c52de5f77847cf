SELECT sample_id, chrom, pos, ref, alt, gene,
       string_agg(DISTINCT panel, ',' ORDER BY panel) AS panels
FROM annotations JOIN gene_panels USING (gene)
WHERE is_splice AND is_synonymous
GROUP BY ALL
