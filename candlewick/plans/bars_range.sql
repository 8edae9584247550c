WITH top AS (
  SELECT symbol FROM current_bars GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1
)
SELECT symbol, bar_interval, ts, open, high, low, close, volume
FROM current_bars
WHERE symbol = (SELECT symbol FROM top)
  AND ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-04-01 00:00:00+00'
