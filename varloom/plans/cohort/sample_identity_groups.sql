WITH RECURSIVE links AS (
    SELECT sample_a AS a, sample_b AS b FROM sample_pairs WHERE similarity >= 0.5
    UNION ALL
    SELECT sample_b, sample_a FROM sample_pairs WHERE similarity >= 0.5
), reachable(a, b) AS (
    SELECT DISTINCT sample_id, sample_id FROM somatic_variants
    UNION
    SELECT r.a, l.b FROM reachable r JOIN links l ON l.a = r.b
)
SELECT a AS sample_id, min(b) AS group_id, count(*) AS group_size,
       count(DISTINCT patient_id) AS patient_count
FROM reachable LEFT JOIN tumor_samples t ON t.sample_id = b
GROUP BY a
