SELECT feature_id, seqname, feature_type, start_pos, end_pos, strand, gene_id, length
FROM stored_features
WHERE source = 'protein_coding' AND length < 400
ORDER BY feature_id
LIMIT 20
