WITH first_records AS (
  SELECT model_name, version, arg_min_null(result_id, (created_at, result_id)) AS first_id FROM fit_results GROUP BY 1, 2
)
SELECT model_name, version, e.key AS metric, arg_max_null(e.value, (created_at, result_id)) AS value,
       max(e.value) FILTER (WHERE result_id = first_id) AS registered_value,
       count(*) FILTER (WHERE result_id <> first_id) AS updates, max(created_at) AS updated_at
FROM fit_metric_rows JOIN first_records USING (model_name, version)
GROUP BY 1, 2, 3
