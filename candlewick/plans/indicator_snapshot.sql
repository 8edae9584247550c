WITH s AS (
  SELECT i.symbol, i.ts, i.close, i.rsi_14, i.macd, i.macd_signal, i.macd - i.macd_signal AS macd_histogram,
         CASE WHEN count(h.close) OVER w20 = 20 THEN avg(h.close) OVER w20 END AS mid,
         CASE WHEN count(h.close) OVER w20 = 20 THEN stddev_pop(h.close) OVER w20 END AS sd,
         CASE WHEN count(h.close) OVER w50 = 50 THEN avg(h.close) OVER w50 END AS sma_50,
         row_number() OVER (PARTITION BY h.symbol ORDER BY h.ts DESC) AS back
  FROM indicator_states i JOIN hourly_bars h USING (symbol, ts)
  WINDOW w20 AS (PARTITION BY h.symbol ORDER BY h.ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY h.symbol ORDER BY h.ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, close, rsi_14, macd, macd_signal, macd_histogram,
       mid + 2 * sd AS bb_upper, mid AS bb_middle, mid - 2 * sd AS bb_lower, mid AS sma_20, sma_50
FROM s WHERE back <= 20
