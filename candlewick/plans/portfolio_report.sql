WITH times AS (
  SELECT DISTINCT run_id, ts FROM supplied_values
), curves AS (
  SELECT run_id, symbol, min(initial_capital) AS initial_capital, min(periods_per_year) AS p FROM supplied_values GROUP BY 1, 2
), grid AS (
  SELECT t.run_id, t.ts, c.symbol, c.initial_capital, c.p FROM times t JOIN curves c USING (run_id)
), filled AS (
  SELECT g.run_id, g.ts, g.initial_capital, g.p, coalesce(v.value, g.initial_capital) AS value
  FROM grid g ASOF LEFT JOIN supplied_values v ON v.run_id = g.run_id AND v.symbol = g.symbol AND v.ts <= g.ts
), portfolio AS (
  SELECT run_id, ts, count(*) AS symbols, avg(value) AS value, min(initial_capital) AS initial_capital, min(p) AS p FROM filled GROUP BY 1, 2
), steps AS (
  SELECT *, value / nullif(lag(value) OVER w, 0) - 1 AS r,
         CASE WHEN row_number() OVER w > 1 THEN value / nullif(first_value(value) OVER w, 0) END AS cumulative
  FROM portfolio WINDOW w AS (PARTITION BY run_id ORDER BY ts)
), falls AS (
  SELECT *, cumulative / nullif(max(cumulative) OVER (PARTITION BY run_id ORDER BY ts), 0) - 1 AS drawdown FROM steps
), totals AS (
  SELECT run_id, min(symbols) AS symbols, count(*) AS times, arg_max(value, ts) AS final_value,
         arg_max(value, ts) / nullif(min(initial_capital), 0) - 1 AS total_return, min(p) AS p,
         CASE WHEN count(r) >= 2 THEN stddev_samp(r) * sqrt(min(p)) END AS volatility, min(drawdown) AS max_drawdown
  FROM falls GROUP BY run_id
)
SELECT run_id, symbols, times, final_value, total_return, total_return * p / times AS annualized_return, volatility,
       CASE WHEN volatility > 0 THEN total_return * p / times / volatility ELSE 0.0 END AS sharpe_ratio, max_drawdown
FROM totals
