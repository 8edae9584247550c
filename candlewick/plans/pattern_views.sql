SELECT symbol, ts,
  (hammer + bullish_engulfing + bullish_harami + piercing_pattern + morning_star + three_white_soldiers + bullish_marubozu)::INT AS bullish,
  (hanging_man + shooting_star + bearish_engulfing + bearish_harami + dark_cloud_cover + evening_star + three_black_crows + bearish_marubozu)::INT AS bearish,
  (doji + long_legged_doji + dragonfly_doji + gravestone_doji + hammer + hanging_man + shooting_star + inverted_hammer)::INT AS reversal
FROM pattern_flags
