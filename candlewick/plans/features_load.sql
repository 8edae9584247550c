SELECT symbol, ts,
       max(feature_value) FILTER (WHERE feature_name = 'rsi_14') AS rsi_14,
       max(feature_value) FILTER (WHERE feature_name = 'macd') AS macd,
       max(feature_value) FILTER (WHERE feature_name = 'bb_width') AS bb_width
FROM stored_features
WHERE feature_name IN ('rsi_14', 'macd', 'bb_width')
  AND ts >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-04-01 00:00:00+00'
GROUP BY symbol, ts
