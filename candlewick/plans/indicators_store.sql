WITH ind AS (
  SELECT symbol, ts, feature_name, feature_value::DOUBLE AS feature_value FROM (
    SELECT * EXCLUDE (open, high, low, close, volume) FROM all_indicators
  ) UNPIVOT (feature_value FOR feature_name IN (COLUMNS(* EXCLUDE (symbol, ts))))
), ind_values AS (
  SELECT * FROM ind WHERE feature_value IS NOT NULL AND NOT isnan(feature_value)
)
SELECT symbol, ts, feature_name, feature_value, 'indicators' AS source FROM ind_values
UNION ALL
SELECT s.symbol, s.ts, s.feature_name, s.feature_value, 'writes' AS source
FROM stored_features s
WHERE NOT EXISTS (
  SELECT 1 FROM ind_values i WHERE i.symbol = s.symbol AND i.ts = s.ts AND i.feature_name = s.feature_name
)
