SELECT symbol, bar_interval, ts, open, high, low, close, volume
FROM current_bars
WHERE bar_interval = '1h' AND symbol IN (SELECT symbol FROM assets WHERE listed)
