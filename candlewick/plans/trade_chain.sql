-- Trades, equity, drawdown and metrics of a signal series view.
-- {series} has run_id, symbol, ts, close, signal, sl, tp, xs, initial_capital,
-- periods_per_year, i (row number in the series) and n (series length); every view
-- below is named with the prefix {p}.
{p}_steps AS (
  SELECT run_id, symbol, i, n, ts, close, false AS exited, 0 AS prev_pos,
         CAST(NULL AS DOUBLE) AS prev_entry, CAST(NULL AS TIMESTAMPTZ) AS prev_entry_ts,
         CASE WHEN signal > 0 THEN 1 WHEN signal < 0 THEN -1 ELSE 0 END AS pos,
         CASE WHEN signal <> 0 THEN close END AS entry,
         CASE WHEN signal <> 0 THEN ts END AS entry_ts
  FROM {series} WHERE i = 1
  UNION ALL
  SELECT q.run_id, q.symbol, q.i, q.n, q.ts, q.close, q.ex, q.ppos, q.pentry, q.pentry_ts,
         CASE WHEN NOT (q.ppos = 0 OR q.ex) THEN q.ppos WHEN q.signal > 0 THEN 1 WHEN q.signal < 0 THEN -1 ELSE 0 END,
         CASE WHEN NOT (q.ppos = 0 OR q.ex) THEN q.pentry WHEN q.signal <> 0 THEN q.close END,
         CASE WHEN NOT (q.ppos = 0 OR q.ex) THEN q.pentry_ts WHEN q.signal <> 0 THEN q.ts END
  FROM (
    SELECT n.run_id, n.symbol, n.i, n.n, n.ts, n.close, n.signal, p.pos AS ppos, p.entry AS pentry, p.entry_ts AS pentry_ts,
           coalesce((p.pos = 1 AND (n.close <= p.entry * (1 - n.sl) OR n.close >= p.entry * (1 + n.tp)))
             OR (p.pos = -1 AND n.xs AND (n.close >= p.entry * (1 + n.sl) OR n.close <= p.entry * (1 - n.tp))), false) AS ex
    FROM {p}_steps p JOIN {series} n ON n.run_id = p.run_id AND n.symbol = p.symbol AND n.i = p.i + 1
  ) q
),
{p}_trades_raw AS (
  SELECT run_id, symbol, prev_entry_ts AS entry_ts, ts AS exit_ts, prev_entry AS entry_price, close AS exit_price,
         prev_pos AS side, false AS forced
  FROM {p}_steps WHERE exited
  UNION ALL
  SELECT run_id, symbol, entry_ts, ts, entry, close, pos, true
  FROM {p}_steps WHERE i = n AND pos <> 0
),
{p}_trades AS (
  SELECT run_id, symbol, row_number() OVER (PARTITION BY run_id, symbol ORDER BY entry_ts)::INT AS trade_no,
         entry_ts, exit_ts, entry_price, exit_price,
         CASE WHEN side = 1 THEN 'LONG' ELSE 'SHORT' END AS position,
         CASE WHEN side = 1 THEN (exit_price - entry_price) / entry_price ELSE (entry_price - exit_price) / entry_price END AS profit_pct,
         forced
  FROM {p}_trades_raw
),
{p}_equity AS (
  SELECT s.run_id, s.symbol, s.ts, s.i, s.n, s.close, s.periods_per_year, s.initial_capital,
         s.initial_capital * coalesce(product(1 + x.profit_pct) OVER (PARTITION BY s.run_id, s.symbol ORDER BY s.ts ROWS UNBOUNDED PRECEDING), 1.0) AS k,
         o.position AS open_position, o.entry_price AS open_entry
  FROM {series} s
  LEFT JOIN {p}_trades x ON x.run_id = s.run_id AND x.symbol = s.symbol AND x.exit_ts = s.ts AND NOT x.forced
  LEFT JOIN {p}_trades o ON o.run_id = s.run_id AND o.symbol = s.symbol AND o.entry_ts <= s.ts AND (s.ts < o.exit_ts OR o.forced)
),
{p}_values AS (
  SELECT run_id, symbol, ts, i, n, close, periods_per_year, initial_capital,
         CASE WHEN open_position = 'LONG' THEN k * close / open_entry
              WHEN open_position = 'SHORT' THEN k * (2 - close / open_entry) ELSE k END AS value
  FROM {p}_equity
),
{p}_drawdown AS (
  SELECT run_id, symbol, ts, cumulative, running_max, cumulative / nullif(running_max, 0) - 1 AS drawdown
  FROM (
    SELECT *, max(cumulative) OVER (PARTITION BY run_id, symbol ORDER BY ts ROWS UNBOUNDED PRECEDING) AS running_max
    FROM (
      SELECT run_id, symbol, ts,
             CASE WHEN i > 1 THEN value / nullif(first_value(value) OVER (PARTITION BY run_id, symbol ORDER BY ts), 0) END AS cumulative
      FROM {p}_values
    )
  )
),
{p}_return_metrics AS (
  WITH v AS (
    SELECT *, value / nullif(lag(value) OVER (PARTITION BY run_id, symbol ORDER BY ts), 0) - 1 AS r FROM {p}_values
  ), a AS (
    SELECT v.run_id, v.symbol, count(*) AS bars, stddev_samp(r) AS sd, count(r) AS nr,
           min(d.drawdown) AS max_drawdown, arg_min(close, v.ts) AS first_close, arg_max(close, v.ts) AS last_close,
           min(initial_capital) AS initial_capital, min(periods_per_year) AS p
    FROM v JOIN {p}_drawdown d USING (run_id, symbol, ts)
    GROUP BY 1, 2
  ), g AS (
    SELECT run_id, symbol, product(1 + profit_pct) AS growth FROM {p}_trades GROUP BY 1, 2
  ), m AS (
    SELECT a.*, initial_capital * coalesce(g.growth, 1.0) AS final_capital,
           coalesce(g.growth, 1.0) - 1 AS total_return
    FROM a LEFT JOIN g USING (run_id, symbol)
  )
  SELECT run_id, symbol, bars, final_capital, final_capital / initial_capital - 1 AS total_return,
         (final_capital / initial_capital - 1) * p / bars AS annualized_return,
         CASE WHEN nr >= 2 THEN sd * sqrt(p) END AS volatility,
         CASE WHEN nr >= 2 AND sd * sqrt(p) > 0 THEN ((final_capital / initial_capital - 1) * p / bars) / (sd * sqrt(p)) ELSE 0.0 END AS sharpe_ratio,
         max_drawdown, last_close / nullif(first_close, 0) - 1 AS buy_hold_return,
         (final_capital / initial_capital - 1) - (last_close / nullif(first_close, 0) - 1) AS excess_return
  FROM m
),
{p}_trade_metrics AS (
  WITH k AS (SELECT DISTINCT run_id, symbol FROM {series}),
  s AS (
    SELECT run_id, symbol, count(*) AS num_trades, count(*) FILTER (WHERE profit_pct > 0) AS wins,
           avg(profit_pct) FILTER (WHERE profit_pct > 0) AS avg_win, avg(profit_pct) FILTER (WHERE profit_pct < 0) AS avg_loss
    FROM {p}_trades GROUP BY 1, 2
  )
  SELECT k.run_id, k.symbol, coalesce(s.num_trades, 0) AS num_trades,
         CASE WHEN coalesce(s.num_trades, 0) = 0 THEN 0.0 ELSE s.wins / s.num_trades END AS win_rate,
         coalesce(s.avg_win, 0.0) AS avg_win, coalesce(s.avg_loss, 0.0) AS avg_loss,
         CASE WHEN coalesce(s.num_trades, 0) = 0 THEN 0.0 WHEN coalesce(s.avg_loss, 0.0) = 0 THEN 'inf'::DOUBLE
              ELSE abs(coalesce(s.avg_win, 0.0) / s.avg_loss) END AS profit_factor
  FROM k LEFT JOIN s USING (run_id, symbol)
)
