SELECT symbol, ts, rsi_14, rsi_21, stoch_k, stoch_d, williams_r, momentum_5, momentum_10, momentum_20, macd, macd_signal
FROM all_indicators
