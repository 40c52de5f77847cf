-- The distinct exons of transcripts.
SELECT DISTINCT gene_id, transcript_id, seqname, strand, start_pos, end_pos
FROM stored_features
WHERE feature_type = 'exon' AND start_pos <= end_pos
  AND gene_id IS NOT NULL AND transcript_id IS NOT NULL
