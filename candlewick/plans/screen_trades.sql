-- Valid trades are numbered per symbol; each trade looks up the ten numbers on either side.
SELECT tick_id, symbol, ts, price, reference_price
FROM (
  SELECT t.tick_id, t.symbol, t.ts, t.price, t.valid, median(v.price) AS reference_price
  FROM (
    SELECT n.*, number + step AS wanted, step
    FROM numbered_trades n CROSS JOIN (SELECT unnest(range(-10, 11)) AS step)
    WHERE (valid AND step <> 0) OR (NOT valid AND step > -10)
  ) t
  LEFT JOIN numbered_trades v ON v.symbol = t.symbol AND v.valid AND v.number = t.wanted
  GROUP BY ALL
)
WHERE NOT valid OR price > 2 * reference_price OR price < reference_price / 2
