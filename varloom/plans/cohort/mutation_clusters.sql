WITH steps AS (
    SELECT *, pos - lag(pos) OVER (PARTITION BY sample_id, chrom ORDER BY pos) AS gap
    FROM (SELECT DISTINCT sample_id, chrom, pos FROM somatic_variants)
), runs AS (
    SELECT *, count(*) FILTER (gap > 1000) OVER (PARTITION BY sample_id, chrom ORDER BY pos) AS run
    FROM steps
)
SELECT sample_id, chrom, min(pos) AS start_pos, max(pos) AS end_pos, count(*) AS position_count
FROM runs
GROUP BY sample_id, chrom, run
HAVING count(*) >= 6
