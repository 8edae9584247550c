-- Bars from raw trades at every interval: each trade once, bucketed from midnight, 1970-01-01 or the calendar.
WITH trades AS (
  SELECT tick_id, symbol, min(ts) AS ts, min(price) AS price, min(size) AS size FROM ticks GROUP BY ALL
), intervals AS (
  SELECT unnest([
    {'name': '1m', 'minutes': 1}, {'name': '2m', 'minutes': 2}, {'name': '5m', 'minutes': 5}, {'name': '15m', 'minutes': 15},
    {'name': '30m', 'minutes': 30}, {'name': '60m', 'minutes': 60}, {'name': '90m', 'minutes': 90}, {'name': '1h', 'minutes': 60},
    {'name': '1d', 'minutes': 1440}, {'name': '5d', 'minutes': 7200}, {'name': '1wk', 'minutes': 0}, {'name': '1mo', 'minutes': 0},
    {'name': '3mo', 'minutes': 0}], recursive := true)
), placed AS (
  SELECT i.name AS bar_interval, t.*, CASE i.name
      WHEN '1wk' THEN date_trunc('week', t.ts)::timestamp
      WHEN '1mo' THEN date_trunc('month', t.ts)::timestamp
      WHEN '3mo' THEN date_trunc('quarter', t.ts)::timestamp
      WHEN '5d' THEN make_timestamp((epoch_us(t.ts) // 432000000000) * 432000000000)
      ELSE date_trunc('day', t.ts)::timestamp + to_minutes((date_diff('minute', date_trunc('day', t.ts), t.ts) // i.minutes) * i.minutes)
    END AS start
  FROM trades t, intervals i
)
SELECT bar_interval, symbol, start AS ts, arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, tick_id)) AS close, coalesce(sum(size), 0) AS volume, count(*) AS trades
FROM placed GROUP BY bar_interval, symbol, start
