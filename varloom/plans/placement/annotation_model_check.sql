WITH checked AS (
    SELECT sample_id, variant_id,
           CASE
               WHEN count(transcript_id) = 0 THEN 'unknown_transcript'
               WHEN count(*) FILTER (seqname = chrom) = 0 THEN 'other_chromosome'
               WHEN count(*) FILTER (seqname = chrom AND gene_id = geneid) = 0 THEN 'other_gene'
               WHEN cdna_pos IS NOT NULL
                   AND count(*) FILTER (seqname = chrom AND pos BETWEEN start_pos AND end_pos) = 0
                   THEN 'outside_exons'
               ELSE 'ok'
           END AS status
    FROM (SELECT *, row_number() OVER () AS no FROM annotations WHERE feature = 'transcript')
    LEFT JOIN exons ON transcript_id = featureid
    GROUP BY no, sample_id, variant_id, cdna_pos
)
SELECT sample_id, status, count(*) AS annotation_count, count(DISTINCT variant_id) AS variant_count
FROM checked
GROUP BY ALL
