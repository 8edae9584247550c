SELECT symbol, ts, rsi_14, rsi_21,
       CASE WHEN rsi_14 < 30 THEN 1 ELSE 0 END::INT AS rsi_oversold,
       CASE WHEN rsi_14 > 70 THEN 1 ELSE 0 END::INT AS rsi_overbought,
       CASE WHEN rn <= 20 THEN 0
            WHEN close < lag(close, 10) OVER w AND rsi_14 > lag(rsi_14, 10) OVER w AND rsi_14 < 40 THEN 1
            WHEN close > lag(close, 10) OVER w AND rsi_14 < lag(rsi_14, 10) OVER w AND rsi_14 > 60 THEN -1
            ELSE 0 END::INT AS rsi_divergence
FROM indicator_states
WINDOW w AS (PARTITION BY symbol ORDER BY ts)
