SELECT symbol, ts, morning_star, evening_star, three_white_soldiers, three_black_crows FROM pattern_flags
