WITH genes AS (
    SELECT gene, list(sample_id) AS samples,
           (SELECT count(DISTINCT sample_id) FROM somatic_variants) AS cohort
    FROM mutated
    GROUP BY gene
), frequent AS (
    SELECT * FROM genes WHERE 100 * len(samples) >= 2 * cohort
)
SELECT a.gene AS gene_a, b.gene AS gene_b,
       len(list_intersect(a.samples, b.samples)) AS both_count,
       len(a.samples) - both_count AS only_a,
       len(b.samples) - both_count AS only_b,
       a.cohort - both_count - only_a - only_b AS neither_count,
       (both_count + 0.5) * (neither_count + 0.5) / ((only_a + 0.5) * (only_b + 0.5)) AS odds_ratio
FROM frequent a JOIN frequent b ON a.gene < b.gene
