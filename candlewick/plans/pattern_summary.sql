SELECT symbol, pattern, sum(hit)::BIGINT AS hits, count(*)::BIGINT AS bars
FROM pattern_flags
UNPIVOT (hit FOR pattern IN (doji, long_legged_doji, dragonfly_doji, gravestone_doji, hammer, hanging_man,
  shooting_star, inverted_hammer, marubozu, bullish_marubozu, bearish_marubozu, bullish_engulfing,
  bearish_engulfing, bullish_harami, bearish_harami, dark_cloud_cover, piercing_pattern, morning_star,
  evening_star, three_white_soldiers, three_black_crows))
GROUP BY symbol, pattern
