SELECT u.indicator, d.description, count(*) AS bars, count(value) AS non_null, count(value) / count(*) AS non_null_share, count(value) >= 0.5 * count(*) AS kept
FROM (SELECT feature AS indicator, value FROM ind_long) u
JOIN (VALUES
  ('sma_5', 'Simple Moving Average (5)'), ('sma_10', 'Simple Moving Average (10)'), ('sma_20', 'Simple Moving Average (20)'),
  ('sma_50', 'Simple Moving Average (50)'), ('sma_100', 'Simple Moving Average (100)'), ('sma_200', 'Simple Moving Average (200)'),
  ('ema_12', 'Exponential Moving Average (12)'), ('ema_26', 'Exponential Moving Average (26)'),
  ('ema_50', 'Exponential Moving Average (50)'), ('ema_100', 'Exponential Moving Average (100)'),
  ('sma_cross_20_50', 'SMA 20/50 Crossover'), ('ema_cross_12_26', 'EMA 12/26 Crossover'),
  ('macd', 'MACD Line'), ('macd_signal', 'MACD Signal Line'), ('macd_histogram', 'MACD Histogram'), ('macd_cross', 'MACD Crossover Signal'),
  ('rsi_14', 'Relative Strength Index (14)'), ('rsi_21', 'Relative Strength Index (21)'), ('rsi_oversold', 'RSI Oversold Signal'),
  ('rsi_overbought', 'RSI Overbought Signal'), ('rsi_divergence', 'RSI Divergence Signal'),
  ('stoch_k', 'Stochastic %K'), ('stoch_d', 'Stochastic %D'), ('williams_r', 'Williams %R'),
  ('bb_upper', 'Bollinger Band Upper'), ('bb_middle', 'Bollinger Band Middle'), ('bb_lower', 'Bollinger Band Lower'),
  ('bb_width', 'Bollinger Band Width'), ('bb_position', 'Bollinger Band Position'), ('atr', 'Average True Range'),
  ('obv', 'On Balance Volume'), ('vwap', 'Volume Weighted Average Price'), ('volume_sma_20', 'Volume Simple Moving Average (20)'),
  ('volume_ratio', 'Volume Ratio'), ('price_range', 'Price Range'), ('body_size', 'Candle Body Size'), ('upper_shadow', 'Upper Shadow'),
  ('lower_shadow', 'Lower Shadow'), ('momentum_5', 'Price Momentum (5)'), ('momentum_10', 'Price Momentum (10)'), ('momentum_20', 'Price Momentum (20)'),
  ('volatility_5', 'Price Volatility (5)'), ('volatility_10', 'Price Volatility (10)'), ('volatility_20', 'Price Volatility (20)'),
  ('support_20', 'Support Level (20)'), ('resistance_20', 'Resistance Level (20)'), ('trend_strength', 'Trend Strength')
) d (indicator, description) USING (indicator)
GROUP BY ALL
