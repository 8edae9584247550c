WITH b AS (
  SELECT *, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS ret,
         row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS back,
         count(*) OVER (PARTITION BY symbol) AS data_points
  FROM hourly_bars
)
SELECT symbol, ts AS last_ts, close AS current_price, 100 * ret AS price_change_24h,
       volume AS volume_24h, high AS high_24h, low AS low_24h, data_points
FROM b WHERE back = 1
