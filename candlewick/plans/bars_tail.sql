SELECT symbol, bar_interval, ts, open, high, low, close, volume,
       series_rows, series_first_ts, series_last_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_interval ORDER BY ts DESC) AS back,
         count(*) OVER (PARTITION BY symbol, bar_interval) AS series_rows,
         min(ts) OVER (PARTITION BY symbol, bar_interval) AS series_first_ts,
         max(ts) OVER (PARTITION BY symbol, bar_interval) AS series_last_ts
  FROM current_bars
) WHERE back <= 100
