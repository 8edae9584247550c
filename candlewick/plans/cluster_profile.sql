WITH r AS (
  SELECT s.feature, s.value, l.label FROM cluster_standardised s JOIN labelled_rows l USING (symbol, ts)
), a AS (
  SELECT label, feature, count(*) AS size, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max
  FROM r GROUP BY 1, 2
)
SELECT label::INT AS cluster, feature, size, 100.0 * size / sum(size) OVER (PARTITION BY feature) AS percentage,
       mean, CASE WHEN size > 1 THEN std END AS std, min, max
FROM a
