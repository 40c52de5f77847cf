SELECT chrom, pos, ref, alt, count(DISTINCT sample_id) AS sample_count,
       count(DISTINCT sample_id) FILTER (gen0_ad1 >= 2) AS normal_samples,
       min(imported_at) AS first_seen_at, max(imported_at) AS last_seen_at
FROM somatic_variants
GROUP BY ALL
HAVING sample_count >= 3
