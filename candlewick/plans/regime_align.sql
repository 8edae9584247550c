SELECT h.symbol, h.ts, h.open, h.high, h.low, h.close, h.volume, l.label AS regime
FROM hourly_bars h
JOIN (SELECT DISTINCT symbol, ts FROM regime_standardised) r USING (symbol, ts)
JOIN labelled_rows l USING (symbol, ts)
