SELECT symbol, ts, bullish_engulfing, bearish_engulfing, bullish_harami, bearish_harami,
       dark_cloud_cover, piercing_pattern
FROM pattern_flags
