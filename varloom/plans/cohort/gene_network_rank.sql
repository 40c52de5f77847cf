WITH RECURSIVE genes AS (
    SELECT *, key_gene::INT / sum(key_gene::INT) OVER () AS start
    FROM (
        SELECT gene, count(*) AS samples,
               EXISTS (SELECT 1 FROM gene_panels p WHERE panel = 'key_genes' AND p.gene = m.gene)
                   AS key_gene
        FROM mutated m
        GROUP BY gene
    )
    QUALIFY bool_or(key_gene) OVER ()
), tumors AS (
    SELECT sample_id, count(*) AS gene_count FROM mutated GROUP BY sample_id
), walk(step, gene, score) AS (
    SELECT 0, gene, start FROM genes
    UNION ALL
    SELECT step + 1, gene, 0.85 * sum(received / gene_count) + 0.15 * start
    FROM (
        SELECT step, sample_id, sum(score / samples) AS received
        FROM walk JOIN genes USING (gene) JOIN mutated USING (gene)
        WHERE step < 10
        GROUP BY step, sample_id
    )
    JOIN tumors USING (sample_id) JOIN mutated USING (sample_id) JOIN genes USING (gene)
    GROUP BY step, gene, start
)
SELECT gene, key_gene, score FROM walk JOIN genes USING (gene) WHERE step = 10
