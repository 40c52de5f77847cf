-- The stored features with integer coordinates and their length.
SELECT *, end_pos - start_pos AS length
FROM (
    SELECT feature_id, seqname, source, feature_type,
           TRY_CAST(regexp_extract(start_pos, '^[+-]?[0-9]+$') AS BIGINT) AS start_pos,
           TRY_CAST(regexp_extract(end_pos, '^[+-]?[0-9]+$') AS BIGINT) AS end_pos,
           score, strand, frame,
           attributes.gene_id, attributes.transcript_id, attributes.exon_number
    FROM feature_docs
)
