WITH s AS (
  SELECT symbol, ts, close,
         CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS mid,
         CASE WHEN count(close) OVER w = 20 THEN stddev_pop(close) OVER w END AS sd
  FROM hourly_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, mid + 2 * sd AS bb_upper, mid AS bb_middle, mid - 2 * sd AS bb_lower,
       100 * ((mid + 2 * sd) - (mid - 2 * sd)) / nullif(mid, 0) AS bb_width,
       (close - (mid - 2 * sd)) / nullif((mid + 2 * sd) - (mid - 2 * sd), 0) AS bb_position
FROM s
