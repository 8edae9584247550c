WITH s AS (
  SELECT i.symbol, i.ts, ema_12, ema_26, ema_50, ema_100,
         CASE WHEN count(h.close) OVER w20 = 20 THEN avg(h.close) OVER w20 END AS sma_20,
         CASE WHEN count(h.close) OVER w50 = 50 THEN avg(h.close) OVER w50 END AS sma_50
  FROM indicator_states i JOIN hourly_bars h USING (symbol, ts)
  WINDOW w20 AS (PARTITION BY h.symbol ORDER BY h.ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY h.symbol ORDER BY h.ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, ema_12, ema_26, ema_50, ema_100,
       CASE WHEN sma_20 > sma_50 THEN 1 ELSE -1 END::INT AS sma_cross_20_50,
       CASE WHEN ema_12 > ema_26 THEN 1 ELSE -1 END::INT AS ema_cross_12_26
FROM s
