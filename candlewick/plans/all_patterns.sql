SELECT * FROM pattern_flags
