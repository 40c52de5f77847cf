WITH losses AS (
    SELECT sample_id, (chrom, pos, ref, alt) AS site, unnest(lof, recursive := true)
    FROM somatic_variants
    WHERE callers_count >= 2
)
SELECT gene, count(DISTINCT site) AS site_count, count(DISTINCT sample_id) AS sample_count,
       count(DISTINCT sample_id) FILTER (hits >= 2) AS double_hit_samples,
       count(DISTINCT sample_id) FILTER (isfinite(perc) AND perc >= 1) AS full_loss_samples
FROM (SELECT *, count(DISTINCT site) OVER (PARTITION BY gene, sample_id) AS hits FROM losses)
WHERE gene IS NOT NULL
GROUP BY gene
