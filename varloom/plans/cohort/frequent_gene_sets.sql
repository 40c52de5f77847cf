WITH RECURSIVE genes AS (
    SELECT gene, list(sample_id) AS samples,
           (SELECT count(DISTINCT sample_id) FROM somatic_variants) AS cohort
    FROM mutated
    GROUP BY gene
), frequent AS (
    SELECT * FROM genes WHERE len(samples) >= 5 AND 100 * len(samples) >= 5 * cohort
), sets(names, samples, cohort) AS (
    SELECT [gene], samples, cohort FROM frequent
    UNION ALL
    SELECT list_append(names, gene), list_intersect(s.samples, g.samples) AS common, s.cohort
    FROM sets s JOIN frequent g ON gene > names[-1]
    WHERE len(names) < 4 AND len(common) >= 5 AND 100 * len(common) >= 5 * s.cohort
)
SELECT array_to_string(names, ',') AS genes, len(names)::INT AS set_size,
       len(samples) AS sample_count, len(samples) / cohort AS support
FROM sets
WHERE len(names) >= 2
