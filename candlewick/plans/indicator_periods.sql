WITH RECURSIVE bar_changes AS (
  SELECT symbol, ts, rn, close, close - lag(close) OVER w AS d,
         CASE WHEN rn = 1 THEN high - low ELSE greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) END AS tr,
         CASE WHEN count(close) OVER w7 = 7 THEN avg(close) OVER w7 END AS sma_7,
         CASE WHEN count(close) OVER w14 = 14 THEN avg(close) OVER w14 END AS sma_14,
         CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS sma_30
  FROM hourly_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY ts),
         w7 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
), first_ranges AS (
  SELECT symbol, avg(tr) AS mean_range FROM bar_changes WHERE rn <= 7 GROUP BY symbol
), steps AS (
  SELECT symbol, rn, close AS e5, close AS e9, close AS e30, close AS e35,
         0.0::DOUBLE AS g9, 0.0::DOUBLE AS l9, 0.0::DOUBLE AS g21, 0.0::DOUBLE AS l21, CAST(NULL AS DOUBLE) AS a7
  FROM bar_changes WHERE rn = 1
  UNION ALL
  SELECT n.symbol, n.rn,
         CASE WHEN n.close IS NULL THEN r.e5 WHEN r.e5 IS NULL THEN n.close ELSE r.e5 + (n.close - r.e5) * 2 / 6 END,
         CASE WHEN n.close IS NULL THEN r.e9 WHEN r.e9 IS NULL THEN n.close ELSE r.e9 + (n.close - r.e9) * 2 / 10 END,
         CASE WHEN n.close IS NULL THEN r.e30 WHEN r.e30 IS NULL THEN n.close ELSE r.e30 + (n.close - r.e30) * 2 / 31 END,
         CASE WHEN n.close IS NULL THEN r.e35 WHEN r.e35 IS NULL THEN n.close ELSE r.e35 + (n.close - r.e35) * 2 / 36 END,
         CASE WHEN n.d IS NULL THEN r.g9 ELSE r.g9 + (greatest(n.d, 0) - r.g9) / 9 END,
         CASE WHEN n.d IS NULL THEN r.l9 ELSE r.l9 + (greatest(-n.d, 0) - r.l9) / 9 END,
         CASE WHEN n.d IS NULL THEN r.g21 ELSE r.g21 + (greatest(n.d, 0) - r.g21) / 21 END,
         CASE WHEN n.d IS NULL THEN r.l21 ELSE r.l21 + (greatest(-n.d, 0) - r.l21) / 21 END,
         CASE WHEN n.rn = 7 THEN f.mean_range WHEN n.tr IS NULL OR n.rn < 7 THEN r.a7 ELSE r.a7 + (n.tr - r.a7) / 7 END
  FROM steps r JOIN bar_changes n ON n.symbol = r.symbol AND n.rn = r.rn + 1 JOIN first_ranges f ON f.symbol = n.symbol
), lines AS (
  SELECT b.*, s.* EXCLUDE (symbol, rn), CASE WHEN b.rn >= 35 AND b.close IS NOT NULL THEN e5 - e35 END AS macd
  FROM bar_changes b JOIN steps s USING (symbol, rn)
), numbered_lines AS (
  SELECT symbol, rn, macd, row_number() OVER (PARTITION BY symbol ORDER BY rn) AS nth FROM lines WHERE macd IS NOT NULL
), signals AS (
  SELECT symbol, rn, nth, macd AS sig FROM numbered_lines WHERE nth = 1
  UNION ALL
  SELECT n.symbol, n.rn, n.nth, r.sig + (n.macd - r.sig) * 2 / 6
  FROM signals r JOIN numbered_lines n ON n.symbol = r.symbol AND n.nth = r.nth + 1
)
SELECT l.symbol, l.ts, sma_7, sma_14, sma_30,
       CASE WHEN l.rn >= 9 AND close IS NOT NULL THEN e9 END AS ema_9,
       CASE WHEN l.rn >= 30 AND close IS NOT NULL THEN e30 END AS ema_30,
       CASE WHEN l.rn < 9 THEN NULL WHEN l9 = 0 THEN 100.0 ELSE 100 - 100 / (1 + g9 / l9) END AS rsi_9,
       CASE WHEN l.rn < 21 THEN NULL WHEN l21 = 0 THEN 100.0 ELSE 100 - 100 / (1 + g21 / l21) END AS rsi_21,
       l.macd, CASE WHEN nth >= 5 THEN sig END AS macd_signal, l.macd - CASE WHEN nth >= 5 THEN sig END AS macd_histogram,
       CASE WHEN tr IS NULL THEN NULL WHEN l.rn < 7 THEN 0.0 ELSE a7 END AS atr_7
FROM lines l LEFT JOIN signals s USING (symbol, rn)
