SELECT model_type, count(*) AS models, count(DISTINCT model_name) AS distinct_names,
       sum(file_size_mb) AS total_size_mb, max(created_at) AS latest_created_at
FROM merged_fits GROUP BY ROLLUP (model_type)
