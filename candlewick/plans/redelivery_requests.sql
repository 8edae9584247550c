WITH delivered AS (
  SELECT DISTINCT symbol, bar_interval, ts, CASE bar_interval WHEN '1h' THEN INTERVAL 1 HOUR ELSE INTERVAL 1 DAY END AS step
  FROM stored_norm WHERE bar_interval IN ('1h', '1d')
), expected AS (
  SELECT symbol, bar_interval, step, unnest(generate_series(date_trunc('day', min(ts)), max(ts), step)) AS ts
  FROM delivered GROUP BY symbol, bar_interval, step
), missing AS (
  SELECT e.symbol, e.bar_interval, e.ts, e.step, (d.ts IS NOT NULL)::INT AS was_delivered,
         row_number() OVER (PARTITION BY e.symbol, e.bar_interval ORDER BY e.ts) AS nth
  FROM expected e LEFT JOIN delivered d USING (symbol, bar_interval, ts)
  WHERE e.ts >= (SELECT min(ts) FROM delivered x WHERE x.symbol = e.symbol AND x.bar_interval = e.bar_interval)
    AND NOT EXISTS (SELECT 1 FROM stored_bars s WHERE s.symbol = e.symbol AND s.bar_interval = e.bar_interval AND s.ts = e.ts)
)
SELECT symbol, bar_interval, min(ts) AS from_ts, max(ts) AS to_ts, count(*) AS missing_bars, sum(was_delivered)::BIGINT AS delivered_bars
FROM missing GROUP BY symbol, bar_interval, ts - nth * step
