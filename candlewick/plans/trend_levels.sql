WITH r AS (
  SELECT *, close / nullif(lag(close) OVER w, 0) - 1 AS ret,
         close / nullif(lag(close, 5) OVER w, 0) - 1 AS momentum_5,
         close / nullif(lag(close, 10) OVER w, 0) - 1 AS momentum_10,
         close / nullif(lag(close, 20) OVER w, 0) - 1 AS momentum_20
  FROM hourly_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), s AS (
  SELECT symbol, ts, high, low, momentum_5, momentum_10, momentum_20,
         CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma_5,
         CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS sma_10,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
         CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50,
         CASE WHEN count(close) OVER w100 = 100 THEN avg(close) OVER w100 END AS sma_100,
         CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma_200,
         CASE WHEN count(ret) OVER w5 = 5 THEN stddev_samp(ret) OVER w5 END AS volatility_5,
         CASE WHEN count(ret) OVER w10 = 10 THEN stddev_samp(ret) OVER w10 END AS volatility_10,
         CASE WHEN count(ret) OVER w20 = 20 THEN stddev_samp(ret) OVER w20 END AS volatility_20,
         CASE WHEN count(low) OVER w20 = 20 THEN min(low) OVER w20 END AS support_20,
         CASE WHEN count(high) OVER w20 = 20 THEN max(high) OVER w20 END AS resistance_20
  FROM r
  WINDOW w5 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w100 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, sma_5, sma_10, sma_20, sma_50, sma_100, sma_200,
       momentum_5, momentum_10, momentum_20, volatility_5, volatility_10, volatility_20,
       support_20, resistance_20, abs(sma_20 - sma_50) / nullif(sma_50, 0) AS trend_strength,
       high - low AS price_range
FROM s
