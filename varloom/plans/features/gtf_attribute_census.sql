SELECT attribute_key, count(*) AS record_count,
       count(*) FILTER (occurrences > 1) AS repeated_count,
       count(*) FILTER (value = '') AS empty_count,
       count(DISTINCT value) AS distinct_values,
       max(length(value))::INT AS max_length
FROM gtf_pairs
GROUP BY attribute_key
