SELECT model_name, version, model_type, symbol, description, tags, metrics, hyperparameters,
       training_data_info, created_at, file_size_mb, registrations, next_version
FROM merged_fits
