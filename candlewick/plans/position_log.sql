SELECT t.run_id, t.symbol, t.entry_ts AS ts, CASE WHEN position = 'LONG' THEN 'BUY' ELSE 'SELL' END AS action,
       entry_price AS price,
       r.initial_capital * coalesce(product(1 + profit_pct) OVER (PARTITION BY t.run_id, t.symbol ORDER BY trade_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1.0) AS capital
FROM supplied_trades t JOIN strategy_runs r USING (run_id)
