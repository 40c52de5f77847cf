WITH coding AS (
    SELECT DISTINCT seqname AS chrom, unnest(generate_series(start_pos, end_pos)) AS pos
    FROM stored_features
    WHERE feature_type = 'CDS'
), hits AS (
    SELECT sample_id, variant_id FROM calls JOIN coding USING (chrom, pos) WHERE callers_count >= 2
)
SELECT sample_id, count(variant_id) AS coding_calls,
       1e6 * count(variant_id) / (SELECT nullif(count(*), 0) FROM coding) AS calls_per_mb,
       cume_dist() OVER (ORDER BY count(variant_id)) AS cohort_share
FROM (SELECT sample_id FROM tumor_samples UNION SELECT sample_id FROM somatic_variants)
LEFT JOIN hits USING (sample_id)
GROUP BY sample_id
