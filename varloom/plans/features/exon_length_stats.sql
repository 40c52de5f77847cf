SELECT count(length) AS feature_count, avg(length) AS mean_length,
       stddev_samp(length) AS stddev_length, min(length) AS min_length, max(length) AS max_length
FROM stored_features
WHERE source = 'protein_coding' AND length < 400
