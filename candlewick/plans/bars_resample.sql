SELECT symbol, date_trunc('day', ts) AS ts,
       arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
       sum(volume) AS volume, count(*) AS bars
FROM hourly_bars GROUP BY 1, 2
