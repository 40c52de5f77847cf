-- The lengths whose percentiles approx_length_quantiles estimates.
SELECT source, feature_type, list(length ORDER BY length) AS lengths
FROM stored_features
WHERE length >= 0
GROUP BY ALL
