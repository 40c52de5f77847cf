WITH collection AS (
    SELECT 'stored' AS origin, source, length AS span FROM stored_features
    UNION ALL
    SELECT 'appended', source, end_pos - start_pos FROM gtf_records
), measured AS (
    SELECT origin, if(source = 'protein_coding' AND span < 400, span, NULL) AS length
    FROM collection
)
SELECT scope, count(origin) AS total_count,
       count(length) AS feature_count, avg(length) AS mean_length,
       stddev_samp(length) AS stddev_length, min(length) AS min_length, max(length) AS max_length
FROM (VALUES ('stored'), ('appended'), ('all')) AS scopes(scope)
LEFT JOIN measured ON scope IN (origin, 'all')
GROUP BY scope
