SELECT (2 - grouping(source) - grouping(feature_type))::INT AS level,
       coalesce(source, '*') AS source, coalesce(feature_type, '*') AS feature_type,
       count(*) AS feature_count, count(*) FILTER (length < 400) AS short_count,
       avg(length) AS mean_length, median(length) AS median_length,
       min(length) AS min_length, max(length) AS max_length
FROM stored_features
WHERE length >= 0
GROUP BY ROLLUP (source, feature_type)
HAVING count(*) > 0
