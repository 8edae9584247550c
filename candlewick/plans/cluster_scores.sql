WITH p AS (
  SELECT c.symbol, c.ts, list(c.z ORDER BY c.feature) AS v FROM cluster_standardised c GROUP BY c.symbol, c.ts
), pl AS (
  SELECT p.symbol, p.ts, p.v, l.label FROM p JOIN labelled_rows l USING (symbol, ts)
), d AS (
  SELECT a.symbol, a.ts, a.label AS own, b.label, avg(list_distance(a.v, b.v)) AS md
  FROM pl a JOIN pl b ON a.symbol = b.symbol AND a.ts <> b.ts GROUP BY 1, 2, 3, 4
), s AS (
  SELECT symbol, ts, max(md) FILTER (WHERE label = own) AS a, min(md) FILTER (WHERE label <> own) AS b FROM d GROUP BY 1, 2
), sp AS (
  SELECT pl.symbol, CASE WHEN s.a IS NULL OR s.b IS NULL THEN 0.0
                         ELSE coalesce((s.b - s.a) / nullif(greatest(s.a, s.b), 0), 0.0) END AS sil
  FROM pl LEFT JOIN s USING (symbol, ts)
), cells AS (
  SELECT c.symbol, l.label, c.feature, count(*) AS n, sum(c.z) AS sx, sum(c.z * c.z) AS sxx
  FROM cluster_standardised c JOIN labelled_rows l USING (symbol, ts) GROUP BY 1, 2, 3
), chm AS (
  SELECT *, sum(sx) OVER (PARTITION BY symbol, feature) / sum(n) OVER (PARTITION BY symbol, feature) AS m FROM cells
), ch AS (
  SELECT symbol, sum(sxx - sx * sx / n) AS within, sum(n * (sx / n - m) * (sx / n - m)) AS between FROM chm GROUP BY 1
), k AS (
  SELECT symbol, count(*) AS points, count(DISTINCT label) AS labels FROM pl GROUP BY 1
)
SELECT k.symbol, k.points, k.labels::INT AS labels,
       CASE WHEN k.labels < 2 THEN 0.0 ELSE (SELECT avg(sil) FROM sp WHERE sp.symbol = k.symbol) END AS silhouette,
       CASE WHEN k.labels < 2 THEN 0.0 WHEN ch.within <= 0 OR k.points = k.labels THEN NULL
            ELSE (ch.between / (k.labels - 1)) / (ch.within / (k.points - k.labels)) END AS calinski_harabasz
FROM k JOIN ch USING (symbol)
