SELECT * FROM all_indicators
