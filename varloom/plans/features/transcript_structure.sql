WITH coding AS (
    SELECT gene_id, transcript_id, seqname, strand, sum(length + 1)::BIGINT AS bases
    FROM (
        SELECT DISTINCT gene_id, transcript_id, seqname, strand, start_pos, length
        FROM stored_features
        WHERE feature_type = 'CDS' AND length >= 0
    )
    GROUP BY ALL
)
SELECT gene_id, transcript_id, seqname, strand,
       min(start_pos) AS start_pos, max(end_pos) AS end_pos, count(*) AS exon_count,
       sum(end_pos - start_pos + 1)::BIGINT AS spliced_length,
       coalesce(bases, 0) AS coding_length, bases % 3 = 0 AS in_frame
FROM exons LEFT JOIN coding USING (gene_id, transcript_id, seqname, strand)
GROUP BY gene_id, transcript_id, seqname, strand, bases
