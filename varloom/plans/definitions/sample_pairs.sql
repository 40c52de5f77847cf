-- Every pair of samples with a site in common.
WITH sites AS (
    SELECT *, count(*) OVER (PARTITION BY sample_id) AS size
    FROM (SELECT DISTINCT sample_id, chrom, pos, ref, alt FROM somatic_variants)
)
SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, count(*) AS shared_sites,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sites a JOIN sites b USING (chrom, pos, ref, alt)
WHERE a.sample_id < b.sample_id
GROUP BY a.sample_id, b.sample_id, a.size, b.size
