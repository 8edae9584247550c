WITH RECURSIVE parts AS (
  SELECT *, i > n * 4 // 5 AS later FROM supplied_series WHERE n >= 2
), train_series AS (
  SELECT * REPLACE (i AS i, n * 4 // 5 AS n) FROM parts WHERE NOT later
), test_series AS (
  SELECT * REPLACE (i - n * 4 // 5 AS i, n - n * 4 // 5 AS n) FROM parts WHERE later
),
{trade_chain:train:train_series},
{trade_chain:test:test_series},
returns AS (
  SELECT k.run_id, k.symbol, coalesce(a.growth, 1.0) - 1 AS train_return, coalesce(b.growth, 1.0) - 1 AS test_return, coalesce(b.trades, 0) AS test_trades
  FROM (SELECT DISTINCT run_id, symbol FROM parts) k
  LEFT JOIN (SELECT run_id, symbol, product(1 + profit_pct) AS growth FROM train_trades GROUP BY 1, 2) a USING (run_id, symbol)
  LEFT JOIN (SELECT run_id, symbol, product(1 + profit_pct) AS growth, count(*) AS trades FROM test_trades GROUP BY 1, 2) b USING (run_id, symbol)
), bounds AS (
  SELECT symbol, min(ts) AS split_ts, arg_max(close, ts) / nullif(arg_min(close, ts), 0) - 1 AS test_buy_hold FROM test_series GROUP BY symbol
), best AS (
  SELECT *, max(train_return) OVER (PARTITION BY symbol) AS best, count(*) OVER (PARTITION BY symbol) AS candidates FROM returns
)
SELECT symbol, split_ts, candidates, run_id, strategy, train_return, test_return, test_trades, test_buy_hold
FROM best JOIN bounds USING (symbol) JOIN strategy_runs USING (run_id)
WHERE train_return >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY run_id) = 1
