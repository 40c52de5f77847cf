SELECT feature_id, length FROM stored_features
