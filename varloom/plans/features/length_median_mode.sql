SELECT count(*) AS feature_count, median(length) AS median_length,
       first(length ORDER BY frequency DESC, length) AS mode_length, max(frequency) AS mode_count
FROM (
    SELECT length, count(*) OVER (PARTITION BY length) AS frequency
    FROM stored_features
    WHERE source = 'protein_coding' AND length < 400
)
