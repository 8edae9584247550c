WITH b AS (
  SELECT symbol, ts, close,
         close / nullif(lag(close) OVER w, 0) - 1 AS ret,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS mid,
         CASE WHEN count(close) OVER w20 = 20 THEN stddev_pop(close) OVER w20 END AS sd,
         row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS back
  FROM tick_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY ts),
         w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts AS last_ts, close, ret, mid - 2 * sd AS bb_lower, mid AS bb_middle,
       mid + 2 * sd AS bb_upper,
       (close - (mid - 2 * sd)) / nullif((mid + 2 * sd) - (mid - 2 * sd), 0) AS bb_position
FROM b WHERE back = 1
