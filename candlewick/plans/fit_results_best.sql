WITH s AS (
  SELECT model_name, version, metrics['silhouette_score'] AS x, first_created_at, first_result_id
  FROM merged_fits WHERE metrics['silhouette_score'] IS NOT NULL
), b AS (
  SELECT model_name, arg_max(version, (x, -epoch_us(first_created_at), -first_result_id)) AS best_version,
         max(x) AS best_value
  FROM s GROUP BY model_name
), n AS (
  SELECT model_name, arg_max(version, (created_at, last_result_id)) AS newest_version
  FROM merged_fits GROUP BY model_name
)
SELECT b.model_name, b.best_version, b.best_value, n.newest_version
FROM b LEFT JOIN n USING (model_name)
