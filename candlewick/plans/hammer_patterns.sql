SELECT symbol, ts, hammer, hanging_man, shooting_star, inverted_hammer FROM pattern_flags
