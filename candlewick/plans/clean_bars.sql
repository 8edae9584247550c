WITH kept AS (
  SELECT symbol, bar_interval, ts, open, high, low, close, volume FROM current_bars
  WHERE NOT (open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND volume IS NULL)
), filled AS (
  SELECT symbol, bar_interval, ts,
         coalesce(open, last_value(open IGNORE NULLS) OVER w) AS open,
         coalesce(high, last_value(high IGNORE NULLS) OVER w) AS high,
         coalesce(low, last_value(low IGNORE NULLS) OVER w) AS low,
         coalesce(close, last_value(close IGNORE NULLS) OVER w) AS close,
         coalesce(volume, last_value(volume IGNORE NULLS) OVER w) AS volume
  FROM kept
  WINDOW w AS (PARTITION BY symbol, bar_interval ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), q AS (
  SELECT symbol, bar_interval, quantile_cont(volume, 0.99) AS q99 FROM filled GROUP BY 1, 2
)
SELECT f.symbol, f.bar_interval, f.ts, f.open,
       greatest(f.open, f.high, f.close) AS high, least(f.open, f.low, f.close) AS low, f.close,
       CASE WHEN f.volume > 10 * q.q99 THEN q.q99 ELSE f.volume END AS volume
FROM filled f LEFT JOIN q USING (symbol, bar_interval)
