SELECT symbol, ts, marubozu, bullish_marubozu, bearish_marubozu FROM pattern_flags
