SELECT *, EXISTS (SELECT 1 FROM gene_panels p WHERE panel = 'key_genes' AND p.gene = g.gene)
           AS key_gene
FROM (
    SELECT coalesce(gene, '.') AS gene,
           count(DISTINCT (chrom, pos, ref, alt)) AS site_count,
           count(DISTINCT sample_id) AS sample_count
    FROM annotations
    WHERE is_splice AND is_synonymous
    GROUP BY 1
) g
