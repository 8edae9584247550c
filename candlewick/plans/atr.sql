SELECT symbol, ts, true_range, atr FROM indicator_states
