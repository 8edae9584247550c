SELECT * FROM cluster_standardised
