WITH r AS (
  SELECT *, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) AS ratio
  FROM hourly_bars
), f AS (
  SELECT symbol, ts, open, high, low, close, volume,
         ratio - 1 AS ret,
         CASE WHEN ratio > 0 THEN ln(ratio) END AS log_return,
         high / nullif(low, 0) AS high_low_ratio,
         abs(close - open) AS body_size,
         high - CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN greatest(open, close) END AS upper_shadow,
         CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN least(open, close) END - low AS lower_shadow,
         CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS volume_ma,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma_20,
         CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma_50,
         CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS ma_200
  FROM r
  WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, open, high, low, close, volume, ret, log_return,
       CASE WHEN count(ret) OVER w20 = 20 THEN stddev_samp(ret) OVER w20 END AS volatility,
       high_low_ratio, body_size, upper_shadow, lower_shadow, volume_ma,
       volume / nullif(volume_ma, 0) AS volume_ratio, ma_20, ma_50, ma_200
FROM f
WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
