WITH pts AS (
  SELECT symbol, ts, list(z ORDER BY feature) AS vec FROM cluster_standardised GROUP BY symbol, ts
), numbered AS (
  SELECT symbol, ts, vec,
         row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM pts
), seg AS (
  SELECT symbol, rn, n, ts AS start_ts,
         list(vec) OVER f AS vecs,
         last_value(ts) OVER f AS end_ts
  FROM numbered
  WINDOW f AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
)
SELECT symbol, start_ts, end_ts, rn::INT AS seq, flatten(vecs) AS "values"
FROM seg
WHERE rn <= n - 19
