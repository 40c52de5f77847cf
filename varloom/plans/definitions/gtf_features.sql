-- GTF records with their attributes.
SELECT r.*, coalesce(attributes, []) AS attributes, gene_id, transcript_id, exon_text,
       TRY_CAST(regexp_extract(exon_text, '^[+-]?[0-9]+$') AS INT) AS exon_number
FROM gtf_records r
LEFT JOIN (
    SELECT file_path, line_no,
           list(attribute_key || '=' || value ORDER BY attribute_key) AS attributes,
           max(value) FILTER (attribute_key = 'gene_id') AS gene_id,
           max(value) FILTER (attribute_key = 'transcript_id') AS transcript_id,
           max(value) FILTER (attribute_key = 'exon_number') AS exon_text
    FROM gtf_pairs
    GROUP BY ALL
) USING (file_path, line_no)
