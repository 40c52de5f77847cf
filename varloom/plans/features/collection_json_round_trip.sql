SELECT * EXCLUDE (length) FROM stored_features
