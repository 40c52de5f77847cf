-- From an uncovered position just after an exon up to the transcript's next exon.
SELECT gene_id, transcript_id, seqname, strand,
       a.end_pos + 1 AS start_pos, min(b.start_pos) - 1 AS end_pos
FROM exons a JOIN exons b USING (gene_id, transcript_id, seqname, strand)
WHERE b.end_pos > a.end_pos
GROUP BY gene_id, transcript_id, seqname, strand, a.end_pos
HAVING min(b.start_pos) > a.end_pos + 1
