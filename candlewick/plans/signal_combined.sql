WITH rows AS (
  SELECT DISTINCT r.symbol, r.ts, l.label, l.raw_ret, l.raw_volatility
  FROM regime_standardised r JOIN labelled_rows l USING (symbol, ts)
), t AS (
  SELECT label,
         (CASE WHEN avg(raw_ret) > 0.01 THEN 'bull' WHEN avg(raw_ret) < -0.01 THEN 'bear' ELSE 'sideways' END) AS trend
  FROM rows GROUP BY label
), cl AS (
  SELECT DISTINCT c.symbol, c.ts, lr.label FROM cluster_standardised c JOIN labelled_rows lr USING (symbol, ts)
), s AS (
  SELECT p.symbol, p.ts,
    CASE WHEN (p.hammer + p.bullish_engulfing + p.bullish_harami + p.piercing_pattern + p.morning_star + p.three_white_soldiers + p.bullish_marubozu)
            - (p.hanging_man + p.shooting_star + p.bearish_engulfing + p.bearish_harami + p.dark_cloud_cover + p.evening_star + p.three_black_crows + p.bearish_marubozu) >= 0.5 THEN 1
         WHEN (p.hammer + p.bullish_engulfing + p.bullish_harami + p.piercing_pattern + p.morning_star + p.three_white_soldiers + p.bullish_marubozu)
            - (p.hanging_man + p.shooting_star + p.bearish_engulfing + p.bearish_harami + p.dark_cloud_cover + p.evening_star + p.three_black_crows + p.bearish_marubozu) <= -0.5 THEN -1
         ELSE 0 END AS ps,
    CASE WHEN t.trend = 'bull' THEN 1 WHEN t.trend = 'bear' THEN -1 ELSE 0 END AS rs,
    CASE WHEN cl.label = 0 THEN 1 WHEN cl.label = 1 THEN -1 ELSE 0 END AS cs
  FROM pattern_flags p
  LEFT JOIN rows r USING (symbol, ts)
  LEFT JOIN t ON t.label = r.label
  LEFT JOIN cl ON cl.symbol = p.symbol AND cl.ts = p.ts
)
SELECT symbol, ts, 0.4 * ps + 0.4 * rs + 0.2 * cs AS score,
       (CASE WHEN 0.4 * ps + 0.4 * rs + 0.2 * cs > 0.3 THEN 1 WHEN 0.4 * ps + 0.4 * rs + 0.2 * cs < -0.3 THEN -1 ELSE 0 END)::INT AS signal
FROM s
