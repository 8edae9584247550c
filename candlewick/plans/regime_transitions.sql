WITH rows AS (SELECT DISTINCT r.symbol, r.ts, l.label FROM regime_standardised r JOIN labelled_rows l USING (symbol, ts)),
p AS (
  SELECT label AS from_regime, lead(label) OVER (PARTITION BY symbol ORDER BY ts) AS to_regime FROM rows
), c AS (
  SELECT from_regime, to_regime, count(*) AS cnt FROM p WHERE to_regime IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT a.i::INT AS from_regime, b.j::INT AS to_regime FROM range(4) a(i), range(4) b(j)
)
SELECT g.from_regime, g.to_regime, coalesce(c.cnt, 0) AS count,
       CASE WHEN sum(coalesce(c.cnt, 0)) OVER (PARTITION BY g.from_regime) = 0 THEN 0.25
            ELSE coalesce(c.cnt, 0) / sum(coalesce(c.cnt, 0)) OVER (PARTITION BY g.from_regime) END AS probability
FROM g LEFT JOIN c USING (from_regime, to_regime)
