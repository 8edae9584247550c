SELECT symbol, bar_interval, ts, open, high, low, close, volume
FROM current_bars
WHERE ts >= TIMESTAMPTZ '2025-05-30 00:00:00+00' AND ts <= TIMESTAMPTZ '2025-06-30 00:00:00+00'
