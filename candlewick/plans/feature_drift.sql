-- The empirical distributions are compared at every value that either part has.
SELECT symbol, indicator, old_count, new_count, distance,
       CASE WHEN old_max - old_min > 1e-9 * greatest(abs(old_max), abs(old_min)) THEN (new_mean - old_mean) / old_deviation END AS mean_shift
FROM (
  SELECT symbol, indicator, count(x) FILTER (old) AS old_count, count(x) FILTER (NOT old) AS new_count,
         avg(x) FILTER (old) AS old_mean, avg(x) FILTER (NOT old) AS new_mean, stddev_pop(x) FILTER (old) AS old_deviation,
         max(x) FILTER (old) AS old_max, min(x) FILTER (old) AS old_min
  FROM (
    SELECT l.symbol, l.feature AS indicator, l.value AS x, b.rn <= floor(b.n * 4 / 5) AS old
    FROM ind_long l
    JOIN (SELECT symbol, ts, rn, count(*) OVER (PARTITION BY symbol) AS n FROM hourly_bars) b USING (symbol, ts)
    WHERE l.feature NOT IN ('ret', 'log_return', 'volatility', 'high_low_ratio', 'volume_ma', 'ma_20', 'ma_50', 'ma_200')
  ) GROUP BY symbol, indicator
) parts
LEFT JOIN (
  SELECT symbol, indicator, max(abs(old_so_far / old_all - new_so_far / new_all)) AS distance
  FROM (
    SELECT symbol, indicator, x, lead(x) OVER w AS following,
           count(*) FILTER (old) OVER w AS old_so_far, count(*) FILTER (NOT old) OVER w AS new_so_far,
           nullif(count(*) FILTER (old) OVER (PARTITION BY symbol, indicator), 0) AS old_all,
           nullif(count(*) FILTER (NOT old) OVER (PARTITION BY symbol, indicator), 0) AS new_all
    FROM (
      SELECT l.symbol, l.feature AS indicator, l.value AS x, b.rn <= floor(b.n * 4 / 5) AS old
      FROM ind_long l
      JOIN (SELECT symbol, ts, rn, count(*) OVER (PARTITION BY symbol) AS n FROM hourly_bars) b USING (symbol, ts)
      WHERE l.value IS NOT NULL
    ) WINDOW w AS (PARTITION BY symbol, indicator ORDER BY x ROWS UNBOUNDED PRECEDING)
  ) WHERE following IS NULL OR following - x > 1e-9 * greatest(abs(x), abs(following))
  GROUP BY symbol, indicator
) gaps USING (symbol, indicator)
