WITH s AS (
  SELECT symbol, ts, volume,
         CASE WHEN close < lag(close) OVER w THEN -volume ELSE volume END AS signed_volume,
         (high + low + close) / 3 AS tp
  FROM hourly_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, ts,
       sum(coalesce(signed_volume, 0.0)) OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING) AS obv,
       CASE WHEN count(tp * volume) OVER w14 = 14 THEN sum(tp * volume) OVER w14 / nullif(sum(volume) OVER w14, 0) END AS vwap,
       CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS volume_sma_20,
       volume / nullif(CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END, 0) AS volume_ratio
FROM s
WINDOW w14 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
