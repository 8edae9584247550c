WITH horizons AS (
  SELECT unnest([1, 5, 10, 20]) AS horizon
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn FROM pattern_flags
), gains AS (
  SELECT b.*, h.horizon::INT AS horizon, l.close / nullif(b.close, 0) - 1 AS gain
  FROM numbered b CROSS JOIN horizons h LEFT JOIN numbered l ON l.symbol = b.symbol AND l.rn = b.rn + h.horizon
), flags AS (
  UNPIVOT (SELECT * EXCLUDE (symbol, ts, open, high, low, close, volume, rn) FROM gains WHERE gain IS NOT NULL)
  ON COLUMNS(* EXCLUDE (horizon, gain)) INTO NAME pattern VALUE hit
)
SELECT pattern, horizon, count(*) FILTER (WHERE hit = 1) AS hits, avg(gain) FILTER (WHERE hit = 1) AS mean_return,
       avg((gain > 0)::INT) FILTER (WHERE hit = 1) AS share_up, count(*) AS base_bars, avg(gain) AS base_return, avg((gain > 0)::INT) AS base_share_up
FROM flags GROUP BY pattern, horizon
