SELECT TIMESTAMPTZ '2025-04-01 00:00:00+00' AS cutoff,
       (SELECT count(*) FROM current_bars WHERE ts < TIMESTAMPTZ '2025-04-01 00:00:00+00') AS bars_dropped,
       (SELECT count(*) FROM stored_features WHERE ts < TIMESTAMPTZ '2025-04-01 00:00:00+00') AS features_dropped,
       (SELECT count(*) FROM current_bars WHERE ts < TIMESTAMPTZ '2025-04-01 00:00:00+00')
         + (SELECT count(*) FROM stored_features WHERE ts < TIMESTAMPTZ '2025-04-01 00:00:00+00') AS total_dropped,
       (SELECT count(*) FROM current_bars WHERE ts >= TIMESTAMPTZ '2025-04-01 00:00:00+00') AS bars_kept,
       (SELECT count(*) FROM stored_features WHERE ts >= TIMESTAMPTZ '2025-04-01 00:00:00+00') AS features_kept
