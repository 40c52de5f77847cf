SELECT * EXCLUDE (attributes), attributes.* FROM feature_docs
