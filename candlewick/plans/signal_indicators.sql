SELECT symbol, ts, macd_cross, rsi_oversold, rsi_overbought, rsi_divergence, sma_cross_20_50, ema_cross_12_26, stoch_k, stoch_d, williams_r, bb_position, volume_ratio
FROM all_indicators
