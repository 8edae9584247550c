SELECT tick_id, arg_min(symbol, ingest_ts) AS symbol, arg_min(ts, ingest_ts) AS ts,
       arg_min(price, ingest_ts) AS price, arg_min(size, ingest_ts) AS size,
       arg_min(side, ingest_ts) AS side, arg_min(venue, ingest_ts) AS venue,
       min(ingest_ts) AS ingest_ts, (count(*) - 1)::INT AS resent
FROM ticks GROUP BY tick_id
