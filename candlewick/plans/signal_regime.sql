WITH rows AS (
  SELECT DISTINCT r.symbol, r.ts, l.label, l.raw_ret, l.raw_volatility
  FROM regime_standardised r JOIN labelled_rows l USING (symbol, ts)
), t AS (
  SELECT label,
         (CASE WHEN avg(raw_ret) > 0.01 THEN 'bull' WHEN avg(raw_ret) < -0.01 THEN 'bear' ELSE 'sideways' END)
         || (CASE WHEN avg(raw_volatility) > 0.02 THEN '_volatile' ELSE '_stable' END) AS regime_type
  FROM rows GROUP BY label
)
SELECT h.symbol, h.ts, t.regime_type,
       (CASE WHEN starts_with(t.regime_type, 'bull') THEN 1 WHEN starts_with(t.regime_type, 'bear') THEN -1 ELSE 0 END)::INT AS signal
FROM hourly_bars h
LEFT JOIN rows r USING (symbol, ts)
LEFT JOIN t ON t.label = r.label
