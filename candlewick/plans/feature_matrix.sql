SELECT * FROM feature_long
