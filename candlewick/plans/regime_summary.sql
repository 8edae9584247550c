WITH rows AS (
  SELECT DISTINCT r.symbol, r.ts, l.label, l.raw_ret, l.raw_volatility
  FROM regime_standardised r JOIN labelled_rows l USING (symbol, ts)
), a AS (
  SELECT label AS regime, count(*) AS size, avg(raw_ret) AS mean_ret, avg(raw_volatility) AS mean_volatility FROM rows GROUP BY 1
)
SELECT regime::INT AS regime, size, 100.0 * size / sum(size) OVER () AS percentage, mean_ret, mean_volatility,
       (CASE WHEN mean_ret > 0.01 THEN 'bull' WHEN mean_ret < -0.01 THEN 'bear' ELSE 'sideways' END)
       || (CASE WHEN mean_volatility > 0.02 THEN '_volatile' ELSE '_stable' END) AS regime_type
FROM a
