SELECT feature_id, start_pos, end_pos FROM stored_features
