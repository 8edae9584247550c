WITH d AS (
  SELECT batch_id, upper(split_part(file_name, '-', 1)) AS symbol,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM bar_deliveries
), a AS (
  SELECT batch_id, min(symbol) AS symbol, count(*) AS rows,
         count(*) FILTER (WHERE coalesce(open < 0, false) OR coalesce(high < 0, false) OR coalesce(low < 0, false) OR coalesce(close < 0, false)) AS negative_prices,
         count(*) FILTER (WHERE coalesce(high < greatest(open, close), false)) AS bad_high,
         count(*) FILTER (WHERE coalesce(low > least(open, close), false)) AS bad_low,
         greatest(count(*) - count(open), count(*) - count(high), count(*) - count(low), count(*) - count(close), count(*) - count(volume)) AS max_nulls,
         count(*) FILTER (WHERE volume = 0) AS zero_volume
  FROM d GROUP BY batch_id
)
SELECT batch_id, symbol, rows, negative_prices, bad_high, bad_low,
       rows > 0 AND negative_prices = 0 AND bad_high = 0 AND bad_low = 0 AS passed,
       CASE WHEN rows > 0 AND negative_prices = 0 AND bad_high = 0 AND bad_low = 0 THEN NULL
            WHEN negative_prices > 0 THEN 'negative_price' WHEN bad_high > 0 THEN 'bad_high' ELSE 'bad_low' END AS reason,
       max_nulls / rows AS max_null_share, max_nulls / rows > 0.10 AS null_warning,
       zero_volume / rows AS zero_volume_share, zero_volume / rows > 0.5 AS zero_volume_warning
FROM a
