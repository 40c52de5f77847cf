WITH parts AS (
    SELECT *, 'skipped_exon' AS event FROM exons
    UNION ALL
    SELECT *, 'retained_intron' FROM introns
)
SELECT gene_id, seqname, strand, a.event, a.start_pos, a.end_pos,
       count(DISTINCT a.transcript_id) AS transcript_count,
       count(DISTINCT b.transcript_id) AS other_count
FROM parts a JOIN parts b USING (gene_id, seqname, strand)
WHERE a.event <> b.event AND b.start_pos <= a.start_pos AND a.end_pos <= b.end_pos
GROUP BY ALL
