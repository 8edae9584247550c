SELECT symbol, ts, macd, macd_signal, macd - macd_signal AS macd_histogram,
       CASE WHEN macd > macd_signal THEN 1 ELSE -1 END::INT AS macd_cross
FROM indicator_states
