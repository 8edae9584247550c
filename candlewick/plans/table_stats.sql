SELECT (SELECT count(*) FROM current_bars) AS bar_rows,
       (SELECT count(*) FROM stored_features) AS feature_rows,
       (SELECT count(*) FROM (SELECT DISTINCT symbol, bar_interval FROM current_bars)) AS metadata_rows,
       (SELECT count(DISTINCT symbol) FROM current_bars) AS bar_symbols,
       (SELECT count(DISTINCT symbol) FROM stored_features) AS feature_symbols,
       (SELECT count(DISTINCT feature_name) FROM stored_features) AS feature_names
