-- Shared definitions for the reference SQL of the jobs.
-- current_bars: newest delivered version of each (symbol, bar_interval, ts).
current_bars AS (
  SELECT symbol, bar_interval, ts, open, high, low, close, volume, batch_id
  FROM (
    SELECT upper(split_part(file_name, '-', 1)) AS symbol, bar_interval, ts,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           batch_id,
           row_number() OVER (
             PARTITION BY upper(split_part(file_name, '-', 1)), bar_interval, ts
             ORDER BY received_at DESC, batch_id DESC, row_in_file DESC) AS pick
    FROM bar_deliveries
  ) WHERE pick = 1
),
-- hourly_bars: the 1h series, with the row number per symbol.
hourly_bars AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn
  FROM current_bars WHERE bar_interval = '1h'
),
-- tick_bars: hourly bars from trades, each tick_id counted once.
unique_ticks AS (
  SELECT tick_id, min(symbol) AS symbol, min(ts) AS ts, min(price) AS price, min(size) AS size
  FROM ticks GROUP BY tick_id
),
numbered_trades AS (
  SELECT tick_id, symbol, ts, price, coalesce(price > 0 AND NOT isnan(price), false) AS valid,
         count(*) FILTER (coalesce(price > 0 AND NOT isnan(price), false)) OVER (PARTITION BY symbol ORDER BY ts, tick_id ROWS UNBOUNDED PRECEDING) AS number
  FROM unique_ticks
),
tick_bars AS (
  SELECT symbol, date_trunc('hour', ts) AS ts,
         arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (ts, tick_id)) AS close, coalesce(sum(size), 0.0) AS volume,
         count(*) AS trades
  FROM unique_ticks GROUP BY 1, 2
),
-- stored_features: the latest non-null write per (symbol, ts, feature_name).
stored_features AS (
  SELECT symbol, ts, feature_name, feature_value, write_id, written_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, ts, feature_name ORDER BY written_at DESC, write_id DESC) AS pick
    FROM feature_writes WHERE feature_value IS NOT NULL AND NOT isnan(feature_value)
  ) WHERE pick = 1
)
,
-- indicator_states: EMA, MACD, RSI and ATR recurrences per hourly series, row by row.
rec_input AS (
  SELECT symbol, ts, rn, high, low, close,
         close - lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS d,
         CASE WHEN rn = 1 THEN high - low
              ELSE greatest(high - low, abs(high - lag(close) OVER (PARTITION BY symbol ORDER BY ts)),
                            abs(low - lag(close) OVER (PARTITION BY symbol ORDER BY ts))) END AS tr
  FROM hourly_bars
),
rec_steps AS (
  SELECT symbol, rn, ts, close, tr,
         close AS e12, close AS e26, close AS e50, close AS e100,
         0.0::DOUBLE AS g14, 0.0::DOUBLE AS l14, 0.0::DOUBLE AS g21, 0.0::DOUBLE AS l21,
         coalesce(tr, 0.0) AS tr_sum, CASE WHEN tr IS NULL THEN 0 ELSE 1 END AS tr_n,
         CAST(NULL AS DOUBLE) AS atr_state
  FROM rec_input WHERE rn = 1
  UNION ALL
  SELECT n.symbol, n.rn, n.ts, n.close, n.tr,
         CASE WHEN n.close IS NULL THEN r.e12 WHEN r.e12 IS NULL THEN n.close ELSE (1 - 2/13) * r.e12 + (2/13) * n.close END,
         CASE WHEN n.close IS NULL THEN r.e26 WHEN r.e26 IS NULL THEN n.close ELSE (1 - 2/27) * r.e26 + (2/27) * n.close END,
         CASE WHEN n.close IS NULL THEN r.e50 WHEN r.e50 IS NULL THEN n.close ELSE (1 - 2/51) * r.e50 + (2/51) * n.close END,
         CASE WHEN n.close IS NULL THEN r.e100 WHEN r.e100 IS NULL THEN n.close ELSE (1 - 2/101) * r.e100 + (2/101) * n.close END,
         CASE WHEN n.d IS NULL THEN r.g14 ELSE (1 - 1/14) * r.g14 + greatest(n.d, 0) / 14 END,
         CASE WHEN n.d IS NULL THEN r.l14 ELSE (1 - 1/14) * r.l14 + greatest(-n.d, 0) / 14 END,
         CASE WHEN n.d IS NULL THEN r.g21 ELSE (1 - 1/21) * r.g21 + greatest(n.d, 0) / 21 END,
         CASE WHEN n.d IS NULL THEN r.l21 ELSE (1 - 1/21) * r.l21 + greatest(-n.d, 0) / 21 END,
         r.tr_sum + coalesce(n.tr, 0.0), r.tr_n + CASE WHEN n.tr IS NULL THEN 0 ELSE 1 END,
         CASE WHEN n.rn < 14 THEN NULL
              WHEN n.rn = 14 THEN (r.tr_sum + coalesce(n.tr, 0.0)) / nullif(r.tr_n + CASE WHEN n.tr IS NULL THEN 0 ELSE 1 END, 0)
              WHEN n.tr IS NULL THEN r.atr_state
              ELSE (13 * r.atr_state + n.tr) / 14 END
  FROM rec_steps r
  JOIN rec_input n ON n.symbol = r.symbol AND n.rn = r.rn + 1
),
macd_line AS (
  SELECT symbol, rn, CASE WHEN rn >= 26 AND close IS NOT NULL THEN e12 - e26 END AS m FROM rec_steps
),
signal_steps AS (
  SELECT symbol, rn, m AS sig, CASE WHEN m IS NULL THEN 0 ELSE 1 END AS seen
  FROM macd_line WHERE rn = 1
  UNION ALL
  SELECT n.symbol, n.rn,
         CASE WHEN n.m IS NULL THEN r.sig WHEN r.sig IS NULL THEN n.m ELSE 0.8 * r.sig + 0.2 * n.m END,
         r.seen + CASE WHEN n.m IS NULL THEN 0 ELSE 1 END
  FROM signal_steps r JOIN macd_line n ON n.symbol = r.symbol AND n.rn = r.rn + 1
),
indicator_states AS (
  SELECT s.symbol, s.ts, s.rn, s.close, s.tr AS true_range,
         CASE WHEN s.rn >= 12 AND s.close IS NOT NULL THEN e12 END AS ema_12,
         CASE WHEN s.rn >= 26 AND s.close IS NOT NULL THEN e26 END AS ema_26,
         CASE WHEN s.rn >= 50 AND s.close IS NOT NULL THEN e50 END AS ema_50,
         CASE WHEN s.rn >= 100 AND s.close IS NOT NULL THEN e100 END AS ema_100,
         CASE WHEN s.rn >= 26 AND s.close IS NOT NULL THEN e12 - e26 END AS macd,
         CASE WHEN s.rn >= 26 AND s.close IS NOT NULL AND g.seen >= 9 THEN g.sig END AS macd_signal,
         CASE WHEN s.rn < 14 THEN NULL WHEN l14 = 0 THEN 100.0 ELSE 100 - 100 / (1 + g14 / l14) END AS rsi_14,
         CASE WHEN s.rn < 21 THEN NULL WHEN l21 = 0 THEN 100.0 ELSE 100 - 100 / (1 + g21 / l21) END AS rsi_21,
         CASE WHEN s.tr IS NULL THEN NULL WHEN s.rn < 14 THEN 0.0 ELSE atr_state END AS atr
  FROM rec_steps s JOIN signal_steps g ON g.symbol = s.symbol AND g.rn = s.rn
)
,
-- pattern_flags: the 21 candlestick flags of every hourly bar.
pattern_base AS (
  SELECT symbol, ts, open, high, low, close, volume,
         abs(close - open) AS b,
         high - CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN greatest(open, close) END AS u,
         CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN least(open, close) END - low AS d,
         CASE WHEN count(abs(close - open)) OVER w20 = 20 THEN avg(abs(close - open)) OVER w20 END AS a,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
         lag(open) OVER w AS o1, lag(high) OVER w AS h1, lag(low) OVER w AS l1, lag(close) OVER w AS c1,
         lag(open, 2) OVER w AS o2, lag(close, 2) OVER w AS c2
  FROM hourly_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY ts),
         w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
pattern_flags AS (
  SELECT symbol, ts, open, high, low, close, volume,
    coalesce(b <= 0.1 * a, false)::INT AS doji,
    coalesce(b <= 0.1 * a AND high - low > 2 * a, false)::INT AS long_legged_doji,
    coalesce(b <= 0.1 * a AND u <= 0.1 * a AND d > a, false)::INT AS dragonfly_doji,
    coalesce(b <= 0.1 * a AND d <= 0.1 * a AND u > a, false)::INT AS gravestone_doji,
    coalesce(d > 2 * b AND u < 0.5 * b, false)::INT AS hammer,
    coalesce(d > 2 * b AND u < 0.5 * b AND close < sma20, false)::INT AS hanging_man,
    coalesce(u > 2 * b AND d < 0.5 * b, false)::INT AS shooting_star,
    coalesce(u > 2 * b AND d < 0.5 * b AND close < sma20, false)::INT AS inverted_hammer,
    coalesce(u < 0.1 * b AND d < 0.1 * b, false)::INT AS marubozu,
    coalesce(u < 0.1 * b AND d < 0.1 * b AND close > open, false)::INT AS bullish_marubozu,
    coalesce(u < 0.1 * b AND d < 0.1 * b AND close < open, false)::INT AS bearish_marubozu,
    coalesce(c1 < o1 AND close > open AND open < c1 AND close > o1, false)::INT AS bullish_engulfing,
    coalesce(c1 > o1 AND close < open AND open > c1 AND close < o1, false)::INT AS bearish_engulfing,
    coalesce(c1 < o1 AND close > open AND open > c1 AND close < o1, false)::INT AS bullish_harami,
    coalesce(c1 > o1 AND close < open AND open < c1 AND close > o1, false)::INT AS bearish_harami,
    coalesce(c1 > o1 AND close < open AND open > h1 AND close < (o1 + c1) / 2, false)::INT AS dark_cloud_cover,
    coalesce(c1 < o1 AND close > open AND open < l1 AND close > (o1 + c1) / 2, false)::INT AS piercing_pattern,
    coalesce(c2 < o2 AND abs(c1 - o1) < 0.5 * a AND close > open AND close > (o2 + c2) / 2, false)::INT AS morning_star,
    coalesce(c2 > o2 AND abs(c1 - o1) < 0.5 * a AND close < open AND close < (o2 + c2) / 2, false)::INT AS evening_star,
    coalesce(close > open AND c1 > o1 AND c2 > o2 AND open > o1 AND o1 > o2, false)::INT AS three_white_soldiers,
    coalesce(close < open AND c1 < o1 AND c2 < o2 AND open < o1 AND o1 < o2, false)::INT AS three_black_crows
  FROM pattern_base
)
,
-- merged_fits: one row per (model_name, version), newest record wins, metrics merged per key.
fit_latest AS (
  SELECT model_name, version,
         arg_max_null(model_type, (created_at, result_id)) AS model_type,
         arg_max_null(symbol, (created_at, result_id)) AS symbol,
         arg_max_null(description, (created_at, result_id)) AS description,
         arg_max_null(tags, (created_at, result_id)) AS tags,
         arg_max_null(hyperparameters, (created_at, result_id)) AS hyperparameters,
         arg_max_null(training_data_info, (created_at, result_id)) AS training_data_info,
         max(created_at) AS created_at,
         arg_max_null(file_size_mb, (created_at, result_id)) AS file_size_mb,
         arg_max_null(result_id, (created_at, result_id)) AS last_result_id,
         count(*) AS registrations,
         min(created_at) AS first_created_at,
         arg_min_null(result_id, (created_at, result_id)) AS first_result_id
  FROM fit_results GROUP BY model_name, version
),
fit_metric_rows AS (
  SELECT model_name, version, created_at, result_id, unnest(map_entries(metrics)) AS e FROM fit_results
),
fit_metrics AS (
  SELECT model_name, version, map_from_entries(list({'key': metric, 'value': value} ORDER BY metric)) AS metrics
  FROM (
    SELECT model_name, version, e.key AS metric, arg_max(e.value, (created_at, result_id)) AS value
    FROM fit_metric_rows GROUP BY 1, 2, 3
  ) GROUP BY 1, 2
),
fit_next AS (
  SELECT model_name,
         CASE WHEN max(parts) IS NULL THEN '1.0.0'
              ELSE array_to_string(list_transform(max(parts), lambda p, i: CASE WHEN i = len(max(parts)) THEN p + 1 ELSE p END), '.') END AS next_version
  FROM (
    SELECT model_name,
           CASE WHEN regexp_full_match(version, '[0-9]+(\.[0-9]+)*')
                THEN list_transform(string_split(version, '.'), lambda x: x::BIGINT) END AS parts
    FROM fit_results
  ) GROUP BY model_name
),
merged_fits AS (
  SELECT l.model_name, l.version, l.model_type, l.symbol, l.description, l.tags,
         coalesce(m.metrics, MAP {}::MAP(VARCHAR, DOUBLE)) AS metrics, l.hyperparameters, l.training_data_info,
         l.created_at, l.file_size_mb, l.registrations, n.next_version,
         l.first_created_at, l.first_result_id, l.last_result_id
  FROM fit_latest l
  LEFT JOIN fit_metrics m USING (model_name, version)
  LEFT JOIN fit_next n USING (model_name)
)
,
-- supplied_trades: trades cut from the supplied signals, one row-by-row state per bar.
supplied_series AS (
  SELECT k.run_id, k.symbol, h.ts, h.close, coalesce(g.signal, 0) AS signal,
         r.stop_loss AS sl, r.take_profit AS tp, r.exit_shorts AS xs, r.initial_capital, r.periods_per_year,
         row_number() OVER (PARTITION BY k.run_id, k.symbol ORDER BY h.ts) AS i,
         count(*) OVER (PARTITION BY k.run_id, k.symbol) AS n
  FROM (SELECT DISTINCT run_id, symbol FROM trade_signals) k
  JOIN hourly_bars h ON h.symbol = k.symbol AND h.close IS NOT NULL
  LEFT JOIN (SELECT run_id, symbol, ts, arg_max_null(signal, signal_id) AS signal
             FROM trade_signals GROUP BY run_id, symbol, ts) g
    ON g.run_id = k.run_id AND g.symbol = k.symbol AND g.ts = h.ts
  JOIN strategy_runs r ON r.run_id = k.run_id
),
-- all_indicators: every base feature and indicator of every hourly bar.
ind_a AS (
  SELECT h.symbol, h.ts, h.rn, h.open, h.high, h.low, h.close, h.volume,
         h.close / nullif(lag(h.close) OVER w, 0) AS ratio,
         abs(h.close - h.open) AS body_size,
         h.high - CASE WHEN h.open IS NOT NULL AND h.close IS NOT NULL THEN greatest(h.open, h.close) END AS upper_shadow,
         CASE WHEN h.open IS NOT NULL AND h.close IS NOT NULL THEN least(h.open, h.close) END - h.low AS lower_shadow,
         h.high / nullif(h.low, 0) AS high_low_ratio,
         h.high - h.low AS price_range,
         h.close / nullif(lag(h.close, 5) OVER w, 0) - 1 AS momentum_5,
         h.close / nullif(lag(h.close, 10) OVER w, 0) - 1 AS momentum_10,
         h.close / nullif(lag(h.close, 20) OVER w, 0) - 1 AS momentum_20,
         CASE WHEN h.close < lag(h.close) OVER w THEN -h.volume ELSE h.volume END AS signed_volume,
         (h.high + h.low + h.close) / 3 AS tp
  FROM hourly_bars h
  WINDOW w AS (PARTITION BY h.symbol ORDER BY h.ts)
),
ind_b AS (
  SELECT *, ratio - 1 AS ret, CASE WHEN ratio > 0 THEN ln(ratio) END AS log_return,
    CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS volume_ma,
    CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma_5,
    CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS sma_10,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50,
    CASE WHEN count(close) OVER w100 = 100 THEN avg(close) OVER w100 END AS sma_100,
    CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma_200,
    CASE WHEN count(close) OVER w20 = 20 THEN stddev_pop(close) OVER w20 END AS bb_sd,
    CASE WHEN count(high) OVER w14 = 14 THEN max(high) OVER w14 END AS hh,
    CASE WHEN count(low) OVER w14 = 14 THEN min(low) OVER w14 END AS ll,
    CASE WHEN count(low) OVER w20 = 20 THEN min(low) OVER w20 END AS support_20,
    CASE WHEN count(high) OVER w20 = 20 THEN max(high) OVER w20 END AS resistance_20,
    sum(coalesce(signed_volume, 0.0)) OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING) AS obv,
    CASE WHEN count(tp * volume) OVER w14 = 14 THEN sum(tp * volume) OVER w14 / nullif(sum(volume) OVER w14, 0) END AS vwap
  FROM ind_a
  WINDOW w5 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w100 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
),
ind_c AS (
  SELECT *,
    CASE WHEN count(ret) OVER w20 = 20 THEN stddev_samp(ret) OVER w20 END AS volatility,
    CASE WHEN count(ret) OVER w5 = 5 THEN stddev_samp(ret) OVER w5 END AS volatility_5,
    CASE WHEN count(ret) OVER w10 = 10 THEN stddev_samp(ret) OVER w10 END AS volatility_10,
    100 * (close - ll) / nullif(hh - ll, 0) AS stoch_k,
    -100 * (hh - close) / nullif(hh - ll, 0) AS williams_r
  FROM ind_b
  WINDOW w5 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
all_indicators AS (
  SELECT c.symbol, c.ts, c.open, c.high, c.low, c.close, c.volume,
    c.ret, c.log_return, c.volatility, c.high_low_ratio, c.body_size, c.upper_shadow, c.lower_shadow,
    c.volume_ma, c.volume / nullif(c.volume_ma, 0) AS volume_ratio, c.sma_20 AS ma_20, c.sma_50 AS ma_50, c.sma_200 AS ma_200,
    c.sma_5, c.sma_10, c.sma_20, c.sma_50, c.sma_100, c.sma_200,
    s.ema_12, s.ema_26, s.ema_50, s.ema_100,
    CASE WHEN c.sma_20 > c.sma_50 THEN 1 ELSE -1 END AS sma_cross_20_50,
    CASE WHEN s.ema_12 > s.ema_26 THEN 1 ELSE -1 END AS ema_cross_12_26,
    s.macd, s.macd_signal, s.macd - s.macd_signal AS macd_histogram,
    CASE WHEN s.macd > s.macd_signal THEN 1 ELSE -1 END AS macd_cross,
    s.rsi_14, s.rsi_21,
    CASE WHEN s.rsi_14 < 30 THEN 1 ELSE 0 END AS rsi_oversold,
    CASE WHEN s.rsi_14 > 70 THEN 1 ELSE 0 END AS rsi_overbought,
    CASE WHEN c.rn <= 20 THEN 0
         WHEN c.close < lag(c.close, 10) OVER w AND s.rsi_14 > lag(s.rsi_14, 10) OVER w AND s.rsi_14 < 40 THEN 1
         WHEN c.close > lag(c.close, 10) OVER w AND s.rsi_14 < lag(s.rsi_14, 10) OVER w AND s.rsi_14 > 60 THEN -1
         ELSE 0 END AS rsi_divergence,
    c.stoch_k,
    CASE WHEN count(c.stoch_k) OVER w3 = 3 THEN avg(c.stoch_k) OVER w3 END AS stoch_d,
    c.williams_r,
    c.sma_20 + 2 * c.bb_sd AS bb_upper, c.sma_20 AS bb_middle, c.sma_20 - 2 * c.bb_sd AS bb_lower,
    100 * ((c.sma_20 + 2 * c.bb_sd) - (c.sma_20 - 2 * c.bb_sd)) / nullif(c.sma_20, 0) AS bb_width,
    (c.close - (c.sma_20 - 2 * c.bb_sd)) / nullif((c.sma_20 + 2 * c.bb_sd) - (c.sma_20 - 2 * c.bb_sd), 0) AS bb_position,
    s.atr, c.obv, c.vwap, c.volume_ma AS volume_sma_20, c.price_range,
    c.momentum_5, c.momentum_10, c.momentum_20, c.volatility_5, c.volatility_10, c.volatility AS volatility_20,
    c.support_20, c.resistance_20, abs(c.sma_20 - c.sma_50) / nullif(c.sma_50, 0) AS trend_strength
  FROM ind_c c JOIN indicator_states s USING (symbol, ts)
  WINDOW w AS (PARTITION BY c.symbol ORDER BY c.ts),
         w3 AS (PARTITION BY c.symbol ORDER BY c.ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
-- feature_long: the dense feature matrix as (symbol, ts, feature, value).
ind_long AS (
  SELECT symbol, ts, feature, value FROM (
    SELECT symbol, ts, ret::DOUBLE AS ret, log_return::DOUBLE AS log_return, volatility::DOUBLE AS volatility,
      high_low_ratio::DOUBLE AS high_low_ratio, body_size::DOUBLE AS body_size, upper_shadow::DOUBLE AS upper_shadow,
      lower_shadow::DOUBLE AS lower_shadow, volume_ma::DOUBLE AS volume_ma, volume_ratio::DOUBLE AS volume_ratio,
      ma_20::DOUBLE AS ma_20, ma_50::DOUBLE AS ma_50, ma_200::DOUBLE AS ma_200, sma_5::DOUBLE AS sma_5,
      sma_10::DOUBLE AS sma_10, sma_20::DOUBLE AS sma_20, sma_50::DOUBLE AS sma_50, sma_100::DOUBLE AS sma_100,
      sma_200::DOUBLE AS sma_200, ema_12::DOUBLE AS ema_12, ema_26::DOUBLE AS ema_26, ema_50::DOUBLE AS ema_50,
      ema_100::DOUBLE AS ema_100, sma_cross_20_50::DOUBLE AS sma_cross_20_50, ema_cross_12_26::DOUBLE AS ema_cross_12_26,
      macd::DOUBLE AS macd, macd_signal::DOUBLE AS macd_signal, macd_histogram::DOUBLE AS macd_histogram,
      macd_cross::DOUBLE AS macd_cross, rsi_14::DOUBLE AS rsi_14, rsi_21::DOUBLE AS rsi_21,
      rsi_oversold::DOUBLE AS rsi_oversold, rsi_overbought::DOUBLE AS rsi_overbought,
      rsi_divergence::DOUBLE AS rsi_divergence, stoch_k::DOUBLE AS stoch_k, stoch_d::DOUBLE AS stoch_d,
      williams_r::DOUBLE AS williams_r, bb_upper::DOUBLE AS bb_upper, bb_middle::DOUBLE AS bb_middle,
      bb_lower::DOUBLE AS bb_lower, bb_width::DOUBLE AS bb_width, bb_position::DOUBLE AS bb_position,
      atr::DOUBLE AS atr, obv::DOUBLE AS obv, vwap::DOUBLE AS vwap, volume_sma_20::DOUBLE AS volume_sma_20,
      price_range::DOUBLE AS price_range, momentum_5::DOUBLE AS momentum_5, momentum_10::DOUBLE AS momentum_10,
      momentum_20::DOUBLE AS momentum_20, volatility_5::DOUBLE AS volatility_5, volatility_10::DOUBLE AS volatility_10,
      volatility_20::DOUBLE AS volatility_20, support_20::DOUBLE AS support_20, resistance_20::DOUBLE AS resistance_20,
      trend_strength::DOUBLE AS trend_strength
    FROM all_indicators
  ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (symbol, ts))))
),
kept_features AS (
  SELECT feature FROM ind_long GROUP BY feature
  HAVING count(value) >= 0.5 * (SELECT count(*) FROM all_indicators)
),
feature_long AS (
  SELECT l.symbol, l.ts, l.feature, l.value
  FROM ind_long l JOIN kept_features USING (feature)
  WHERE (l.symbol, l.ts) IN (
    SELECT symbol, ts FROM ind_long JOIN kept_features USING (feature)
    GROUP BY symbol, ts HAVING count(value) = count(*)
  )
),
-- standardised: chosen groups scaled per symbol, with the rule-based label.
feature_groups AS (
  SELECT feature,
         regexp_matches(upper(feature), 'RSI|STOCH|MOMENTUM|MACD|VOLATILITY|ATR|BB_WIDTH|SMA|EMA|TREND|VOLUME|OBV|VWAP') AS cluster_group,
         regexp_matches(upper(feature), 'RSI|STOCH|MOMENTUM|MACD|VOLATILITY|ATR|BB_WIDTH|VOLUME|OBV|VWAP|RETURN') OR feature = 'ret' AS regime_group
  FROM kept_features
),
labelled_rows AS (
  SELECT DISTINCT l.symbol, l.ts,
         ((CASE WHEN a.ret > 0 THEN 2 ELSE 0 END) + (CASE WHEN a.volume_ratio > 1 THEN 1 ELSE 0 END))::INT AS label,
         a.ret AS raw_ret, a.volatility AS raw_volatility
  FROM feature_long l JOIN all_indicators a USING (symbol, ts)
),
cluster_standardised AS (
  SELECT l.symbol, l.ts, l.feature, l.value,
         CASE WHEN stddev_pop(l.value) OVER p = 0 THEN 0.0 ELSE (l.value - avg(l.value) OVER p) / stddev_pop(l.value) OVER p END AS z,
         avg(l.value) OVER p AS mean_, stddev_pop(l.value) OVER p AS sd_
  FROM feature_long l JOIN feature_groups g USING (feature)
  WHERE g.cluster_group
  WINDOW p AS (PARTITION BY l.symbol, l.feature)
),
regime_standardised AS (
  SELECT l.symbol, l.ts, l.feature, l.value,
         CASE WHEN stddev_pop(l.value) OVER p = 0 THEN 0.0 ELSE (l.value - avg(l.value) OVER p) / stddev_pop(l.value) OVER p END AS z,
         avg(l.value) OVER p AS mean_, stddev_pop(l.value) OVER p AS sd_
  FROM feature_long l JOIN feature_groups g USING (feature)
  WHERE g.regime_group
  WINDOW p AS (PARTITION BY l.symbol, l.feature)
),
-- Stored bar table after ingesting every delivered file: files that pass validation are
-- cleaned as delivered, the last line for a bar then stays, files still holding a null are rejected, and
-- the newest accepted file by received_at, then batch_id, wins each bar.
stored_norm AS (
  SELECT batch_id, file_name, row_in_file, received_at, bar_interval, ts,
         upper(split_part(file_name, '-', 1)) AS symbol,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM bar_deliveries
), stored_valid AS (
  SELECT batch_id FROM stored_norm GROUP BY batch_id
  HAVING count(*) FILTER (WHERE coalesce(open < 0, false) OR coalesce(high < 0, false) OR coalesce(low < 0, false) OR coalesce(close < 0, false)
                              OR coalesce(high < greatest(open, close), false) OR coalesce(low > least(open, close), false)) = 0
), stored_lines AS (
  SELECT * FROM stored_norm WHERE batch_id IN (SELECT batch_id FROM stored_valid)
), stored_kept AS (
  SELECT * FROM stored_lines
  WHERE NOT (open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND volume IS NULL)
), stored_filled AS (
  SELECT batch_id, symbol, bar_interval, ts, received_at, row_in_file,
         coalesce(open, last_value(open IGNORE NULLS) OVER w) AS open,
         coalesce(high, last_value(high IGNORE NULLS) OVER w) AS high,
         coalesce(low, last_value(low IGNORE NULLS) OVER w) AS low,
         coalesce(close, last_value(close IGNORE NULLS) OVER w) AS close,
         coalesce(volume, last_value(volume IGNORE NULLS) OVER w) AS volume
  FROM stored_kept
  WINDOW w AS (PARTITION BY batch_id ORDER BY ts, row_in_file ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), stored_q AS (
  SELECT batch_id, quantile_cont(volume, 0.99) AS q99 FROM stored_filled GROUP BY 1
), stored_cleaned AS (
  SELECT f.batch_id, f.symbol, f.bar_interval, f.ts, f.received_at, f.open,
         greatest(f.open, f.high, f.close) AS high, least(f.open, f.low, f.close) AS low, f.close,
         CASE WHEN f.volume > 10 * q.q99 THEN q.q99 ELSE f.volume END AS volume
  FROM stored_filled f JOIN stored_q q USING (batch_id)
  QUALIFY row_number() OVER (PARTITION BY f.batch_id, f.bar_interval, f.ts ORDER BY f.row_in_file DESC) = 1
), stored_accepted AS (
  SELECT * FROM stored_cleaned WHERE batch_id NOT IN (
    SELECT batch_id FROM stored_cleaned
    WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL)
), stored_bars AS (
  SELECT symbol, bar_interval, ts, open, high, low, close, volume, batch_id FROM stored_accepted
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, ts ORDER BY received_at DESC, batch_id DESC) = 1
)
