SELECT feature_id, source, feature_type FROM feature_docs WHERE source = 'protein_coding'
