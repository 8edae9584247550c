SELECT symbol, ts, doji, long_legged_doji, dragonfly_doji, gravestone_doji FROM pattern_flags
