SELECT symbol, ts, strength,
       CASE WHEN strength >= 0.5 THEN 1 WHEN strength <= -0.5 THEN -1 ELSE 0 END::INT AS signal
FROM (
  SELECT symbol, ts,
    ((hammer + bullish_engulfing + bullish_harami + piercing_pattern + morning_star + three_white_soldiers + bullish_marubozu)
     - (hanging_man + shooting_star + bearish_engulfing + bearish_harami + dark_cloud_cover + evening_star + three_black_crows + bearish_marubozu))::INT AS strength
  FROM pattern_flags
)
