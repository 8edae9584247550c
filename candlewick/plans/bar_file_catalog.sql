WITH f AS (
  SELECT batch_id, min(file_name) AS file_name, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts,
         max(received_at) AS received_at, count(symbol) AS named,
         list(DISTINCT upper(trim(symbol))) FILTER (WHERE symbol IS NOT NULL) AS raw
  FROM bar_deliveries GROUP BY batch_id
), p AS (
  SELECT *, string_split(regexp_replace(file_name, '\.csv$', ''), '_') AS parts,
         split_part(file_name, '_', 1) AS pair
  FROM f
)
SELECT batch_id, file_name, pair, upper(split_part(pair, '-', 1)) AS symbol,
       CASE WHEN strpos(pair, '-') > 0 THEN split_part(pair, '-', -1) END AS quote,
       CASE WHEN len(parts) = 3 THEN parts[2] END AS period,
       CASE WHEN len(parts) = 4 THEN CAST(parts[2] AS DATE) END AS start_date,
       CASE WHEN len(parts) = 4 THEN CAST(parts[3] AS DATE) END AS end_date,
       parts[len(parts)] AS file_interval, rows, first_ts, last_ts, received_at,
       CASE WHEN named > 0 THEN list_bool_and(list_transform(raw, lambda s: s = upper(split_part(pair, '-', 1)) OR s = upper(pair))) END AS symbol_matches
FROM p
