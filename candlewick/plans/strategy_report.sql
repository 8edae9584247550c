WITH RECURSIVE regime_rows AS (
  SELECT DISTINCT r.symbol, r.ts, l.label, l.raw_ret, l.raw_volatility
  FROM regime_standardised r JOIN labelled_rows l USING (symbol, ts)
), regime_types AS (
  SELECT label,
         (CASE WHEN avg(raw_ret) > 0.01 THEN 'bull' WHEN avg(raw_ret) < -0.01 THEN 'bear' ELSE 'sideways' END)
         || (CASE WHEN avg(raw_volatility) > 0.02 THEN '_volatile' ELSE '_stable' END) AS regime_type
  FROM regime_rows GROUP BY label
), cluster_rows AS (
  SELECT DISTINCT c.symbol, c.ts, lr.label FROM cluster_standardised c JOIN labelled_rows lr USING (symbol, ts)
), strengths AS (
  SELECT symbol, ts,
    ((hammer + bullish_engulfing + bullish_harami + piercing_pattern + morning_star + three_white_soldiers + bullish_marubozu)
     - (hanging_man + shooting_star + bearish_engulfing + bearish_harami + dark_cloud_cover + evening_star + three_black_crows + bearish_marubozu))::INT AS strength
  FROM pattern_flags
), inputs AS (
  SELECT h.symbol, h.ts, h.close, s.strength, t.regime_type, c.label AS cluster
  FROM hourly_bars h
  LEFT JOIN strengths s USING (symbol, ts)
  LEFT JOIN regime_rows rr USING (symbol, ts)
  LEFT JOIN regime_types t ON t.label = rr.label
  LEFT JOIN cluster_rows c USING (symbol, ts)
  WHERE h.close IS NOT NULL
), signals AS (
  SELECT r.run_id, x.symbol, x.ts, x.close, r.strategy,
         CASE WHEN x.strength >= r.pattern_threshold THEN 1 WHEN x.strength <= -r.pattern_threshold THEN -1 ELSE 0 END AS ps,
         CASE WHEN starts_with(x.regime_type, r.regime_bull) THEN 1 WHEN starts_with(x.regime_type, r.regime_bear) THEN -1 ELSE 0 END AS rs,
         CASE WHEN x.cluster = r.cluster_buy THEN 1 WHEN x.cluster = r.cluster_sell THEN -1 ELSE 0 END AS cs,
         r.pattern_weight, r.regime_weight, r.cluster_weight,
         r.stop_loss, r.take_profit, r.exit_shorts, r.initial_capital, r.periods_per_year
  FROM inputs x CROSS JOIN strategy_runs r
), report_series AS (
  SELECT run_id, symbol, ts, close,
         CASE strategy
           WHEN 'pattern' THEN ps
           WHEN 'regime' THEN rs
           WHEN 'cluster' THEN cs
           WHEN 'combined' THEN
             CASE WHEN pattern_weight * ps + regime_weight * rs + cluster_weight * cs > 0.3 THEN 1
                  WHEN pattern_weight * ps + regime_weight * rs + cluster_weight * cs < -0.3 THEN -1 ELSE 0 END
           ELSE 0 END AS signal,
         stop_loss AS sl, take_profit AS tp, exit_shorts AS xs, initial_capital, periods_per_year,
         row_number() OVER (PARTITION BY run_id, symbol ORDER BY ts) AS i,
         count(*) OVER (PARTITION BY run_id, symbol) AS n
  FROM signals
),
{trade_chain:report:report_series}
SELECT m.run_id, m.symbol, r.strategy, m.bars, m.final_capital, m.total_return, m.annualized_return, m.volatility,
       m.sharpe_ratio, m.max_drawdown, m.buy_hold_return, m.excess_return,
       t.num_trades, t.win_rate, t.avg_win, t.avg_loss, t.profit_factor
FROM report_return_metrics m
JOIN report_trade_metrics t USING (run_id, symbol)
JOIN strategy_runs r USING (run_id)
