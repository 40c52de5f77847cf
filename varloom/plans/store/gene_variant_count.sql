SELECT sample_id, gene, count(*) AS variant_count, max(ordinal) AS highest_ordinal,
       list(ordinal ORDER BY ordinal) = generate_series(1, count(*)) AS complete
FROM sample_records
GROUP BY sample_id, gene
