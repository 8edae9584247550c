WITH s AS (
  SELECT symbol, ts, close,
         CASE WHEN count(high) OVER w = 14 THEN max(high) OVER w END AS hh,
         CASE WHEN count(low) OVER w = 14 THEN min(low) OVER w END AS ll
  FROM hourly_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
), k AS (
  SELECT symbol, ts, 100 * (close - ll) / nullif(hh - ll, 0) AS stoch_k,
         -100 * (hh - close) / nullif(hh - ll, 0) AS williams_r
  FROM s
)
SELECT symbol, ts, stoch_k,
       CASE WHEN count(stoch_k) OVER w3 = 3 THEN avg(stoch_k) OVER w3 END AS stoch_d, williams_r
FROM k
WINDOW w3 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
