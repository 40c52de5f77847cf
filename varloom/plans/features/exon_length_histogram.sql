SELECT length // 25 * 25 AS bin_start, count(*) AS exon_count,
       sum(count(*)) OVER (ORDER BY bin_start) / sum(count(*)) OVER () AS cumulative_share
FROM (
    SELECT DISTINCT seqname, strand, start_pos, end_pos, length
    FROM stored_features
    WHERE source = 'protein_coding' AND feature_type = 'exon' AND length >= 0
)
GROUP BY bin_start
