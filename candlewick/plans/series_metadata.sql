WITH r AS (
  SELECT *, coalesce(abs(close / nullif(lag(close) OVER (PARTITION BY symbol, bar_interval ORDER BY ts), 0) - 1) > 0.5, false) AS jump
  FROM current_bars
), a AS (
  SELECT symbol, bar_interval, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS data_points,
         sum((open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT + (close IS NULL)::INT + (volume IS NULL)::INT) AS nulls,
         count(*) FILTER (WHERE volume = 0) AS zero,
         count(*) FILTER (WHERE coalesce(open < 0, false) OR coalesce(high < 0, false) OR coalesce(low < 0, false) OR coalesce(close < 0, false))
           + count(*) FILTER (WHERE jump) AS anomalies
  FROM r GROUP BY 1, 2
)
SELECT symbol, bar_interval, start_ts, end_ts, data_points,
       nulls / (5 * data_points) AS null_share, zero / data_points AS zero_volume_share, anomalies,
       least(greatest(1 - (nulls / (5 * data_points) + zero / data_points + anomalies / (4 * data_points)), 0.0), 1.0) AS quality_score
FROM a
