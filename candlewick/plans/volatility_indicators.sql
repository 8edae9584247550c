SELECT symbol, ts, atr, bb_width, volatility_5, volatility_10, volatility_20, price_range, body_size
FROM all_indicators
