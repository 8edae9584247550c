SELECT * FROM stored_features
