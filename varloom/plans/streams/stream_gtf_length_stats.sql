SELECT feature_type, count(length) AS feature_count, avg(length) AS mean_length,
       stddev_samp(length) AS stddev_length, min(length) AS min_length, max(length) AS max_length
FROM (SELECT *, end_pos - start_pos AS length FROM gtf_records)
WHERE source = 'protein_coding' AND length < 400
GROUP BY feature_type
