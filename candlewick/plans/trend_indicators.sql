SELECT symbol, ts, sma_20, sma_50, sma_200, ema_12, ema_26, ema_50, trend_strength, sma_cross_20_50, ema_cross_12_26
FROM all_indicators
