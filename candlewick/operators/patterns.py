"""Candlestick pattern flags.

Every flag is an integer 0/1 and never NULL: an unknown condition is 0. The
flags share one window spec per series (lags and the 20-row mean body), so the
whole set costs one exchange and one sort.

Notation: ``b``, ``u``, ``d`` are the body, upper shadow and lower shadow; ``A``
is the mean body over the last 20 rows including the current one; suffixes 1
and 2 refer to one and two rows earlier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import div, flag, guarded_greatest, guarded_least, roll, series_window

DOJI = ("doji", "long_legged_doji", "dragonfly_doji", "gravestone_doji")
HAMMER = ("hammer", "hanging_man", "shooting_star", "inverted_hammer")
MARUBOZU = ("marubozu", "bullish_marubozu", "bearish_marubozu")
TWO_BAR = (
    "bullish_engulfing",
    "bearish_engulfing",
    "bullish_harami",
    "bearish_harami",
    "dark_cloud_cover",
    "piercing_pattern",
)
THREE_BAR = ("morning_star", "evening_star", "three_white_soldiers", "three_black_crows")
ALL_PATTERNS = DOJI + HAMMER + MARUBOZU + TWO_BAR + THREE_BAR

# The three pattern sets used for trading views and the pattern strategy.
BULLISH = (
    "hammer",
    "bullish_engulfing",
    "bullish_harami",
    "piercing_pattern",
    "morning_star",
    "three_white_soldiers",
    "bullish_marubozu",
)
BEARISH = (
    "hanging_man",
    "shooting_star",
    "bearish_engulfing",
    "bearish_harami",
    "dark_cloud_cover",
    "evening_star",
    "three_black_crows",
    "bearish_marubozu",
)
REVERSAL = (
    "doji",
    "long_legged_doji",
    "dragonfly_doji",
    "gravestone_doji",
    "hammer",
    "hanging_man",
    "shooting_star",
    "inverted_hammer",
)

# Display names of the flags, for reports.
DISPLAY_NAMES = {
    "doji": "Doji",
    "long_legged_doji": "Long-Legged Doji",
    "dragonfly_doji": "Dragonfly Doji",
    "gravestone_doji": "Gravestone Doji",
    "hammer": "Hammer",
    "hanging_man": "Hanging Man",
    "shooting_star": "Shooting Star",
    "inverted_hammer": "Inverted Hammer",
    "marubozu": "Marubozu",
    "bullish_marubozu": "Bullish Marubozu",
    "bearish_marubozu": "Bearish Marubozu",
    "bullish_engulfing": "Bullish Engulfing",
    "bearish_engulfing": "Bearish Engulfing",
    "bullish_harami": "Bullish Harami",
    "bearish_harami": "Bearish Harami",
    "dark_cloud_cover": "Dark Cloud Cover",
    "piercing_pattern": "Piercing Pattern",
    "morning_star": "Morning Star",
    "evening_star": "Evening Star",
    "three_white_soldiers": "Three White Soldiers",
    "three_black_crows": "Three Black Crows",
}

_TEMP = ("_b", "_u", "_d", "_A", "_sma20", "_o1", "_h1", "_l1", "_c1", "_o2", "_c2", "_b1")


def _prepared(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    w = series_window(keys)
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    return (
        bars.withColumn("_b", F.abs(c - o))
        .withColumn("_u", h - guarded_greatest(o, c))
        .withColumn("_d", guarded_least(o, c) - l)
        .withColumn("_A", roll(F.avg, F.abs(c - o), 20, w))
        .withColumn("_sma20", roll(F.avg, "close", 20, w))
        .withColumn("_o1", F.lag("open").over(w))
        .withColumn("_h1", F.lag("high").over(w))
        .withColumn("_l1", F.lag("low").over(w))
        .withColumn("_c1", F.lag("close").over(w))
        .withColumn("_o2", F.lag("open", 2).over(w))
        .withColumn("_c2", F.lag("close", 2).over(w))
    )


def _flags() -> dict[str, Column]:
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    b, u, d, A = F.col("_b"), F.col("_u"), F.col("_d"), F.col("_A")
    o1, h1, l1, c1, o2, c2 = (F.col(x) for x in ("_o1", "_h1", "_l1", "_c1", "_o2", "_c2"))
    b1 = F.abs(c1 - o1)
    green, red = c > o, c < o
    green1, red1 = c1 > o1, c1 < o1
    green2, red2 = c2 > o2, c2 < o2
    doji = b <= 0.1 * A
    hammer = (d > 2 * b) & (u < 0.5 * b)
    star = (u > 2 * b) & (d < 0.5 * b)
    marubozu = (u < 0.1 * b) & (d < 0.1 * b)
    below_sma = c < F.col("_sma20")
    conds = {
        "doji": doji,
        "long_legged_doji": doji & ((h - l) > 2 * A),
        "dragonfly_doji": doji & (u <= 0.1 * A) & (d > A),
        "gravestone_doji": doji & (d <= 0.1 * A) & (u > A),
        "hammer": hammer,
        "hanging_man": hammer & below_sma,
        "shooting_star": star,
        "inverted_hammer": star & below_sma,
        "marubozu": marubozu,
        "bullish_marubozu": marubozu & green,
        "bearish_marubozu": marubozu & red,
        "bullish_engulfing": red1 & green & (o < c1) & (c > o1),
        "bearish_engulfing": green1 & red & (o > c1) & (c < o1),
        "bullish_harami": red1 & green & (o > c1) & (c < o1),
        "bearish_harami": green1 & red & (o < c1) & (c > o1),
        "dark_cloud_cover": green1 & red & (o > h1) & (c < (o1 + c1) / 2),
        "piercing_pattern": red1 & green & (o < l1) & (c > (o1 + c1) / 2),
        "morning_star": red2 & (b1 < 0.5 * A) & green & (c > (o2 + c2) / 2),
        "evening_star": green2 & (b1 < 0.5 * A) & red & (c < (o2 + c2) / 2),
        "three_white_soldiers": green & green1 & green2 & (o > o1) & (o1 > o2),
        "three_black_crows": red & red1 & red2 & (o < o1) & (o1 < o2),
    }
    return {name: flag(cond) for name, cond in conds.items()}


def with_patterns(
    bars: DataFrame,
    names: Sequence[str] = ALL_PATTERNS,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Append the chosen pattern flags to every bar."""
    unknown = set(names) - set(ALL_PATTERNS)
    if unknown:
        raise ValueError(f"unknown patterns: {sorted(unknown)}")
    flags = _flags()
    df = _prepared(bars, keys)
    return df.select(*bars.columns, *[flags[n].alias(n) for n in names])


def pattern_counts(flags: DataFrame) -> DataFrame:
    """Per bar, how many bullish, bearish and reversal flags fire."""

    def total(names: Sequence[str]) -> Column:
        expr = F.col(names[0])
        for n in names[1:]:
            expr = expr + F.col(n)
        return expr

    return flags.select(
        "symbol",
        "ts",
        total(BULLISH).alias("bullish"),
        total(BEARISH).alias("bearish"),
        total(REVERSAL).alias("reversal"),
    )


def pattern_summary(flags: DataFrame, names: Sequence[str] = ALL_PATTERNS) -> DataFrame:
    """Hits per symbol and flag, zero counts included, with the symbol's bar count.

    Sums are aggregated per symbol first (map-side combine), then unpivoted, so
    the shuffle carries one row per symbol and partition.
    """
    sums = flags.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), *[F.sum(n).cast("long").alias(n) for n in names]
    )
    return sums.unpivot(["symbol", "bars"], list(names), "pattern", "hits").select(
        "symbol", "pattern", "hits", "bars"
    )


def pattern_outcomes(flags: DataFrame, names: Sequence[str] = ALL_PATTERNS, horizons: Sequence[int] = (1, 5, 10, 20)) -> DataFrame:
    """How prices moved after each pattern, over several numbers of bars, next to how they moved after any bar.

    All symbols count together; a bar without a close that many bars later
    doesn't count. Sums combine before the shuffle, one row per horizon and task.
    """
    w = series_window()
    gains = F.array(*(F.struct(F.lit(h).alias("horizon"), (div(F.lead("close", h).over(w), F.col("close")) - 1).alias("gain")) for h in horizons))
    moved = flags.select(*names, gains.alias("gains")).select(*names, F.inline("gains"))
    gain = F.col("gain")
    told = lambda hit: (F.count(F.when(hit, gain)), F.avg(F.when(hit, gain)), F.avg(F.when(hit & gain.isNotNull(), (gain > 0).cast("double"))))
    as_struct = lambda hit: F.struct(*(c.alias(n) for c, n in zip(told(hit), ("hits", "mean_return", "share_up"))))
    base = as_struct(F.lit(True)).alias("base")
    sums = moved.groupBy("horizon").agg(base, F.array(*(F.struct(F.lit(n).alias("pattern"), as_struct(F.col(n) == 1).alias("after")) for n in names)).alias("all"))
    # without bars there are no sums, but every pattern and horizon still has its row
    every = flags.sparkSession.createDataFrame([(n, h) for n in names for h in horizons], "pattern string, horizon int")
    found = every.join(sums.select("horizon", "base", F.inline("all")), ["pattern", "horizon"], "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return found.select(
        "pattern", "horizon", count("after.hits").alias("hits"), "after.mean_return", "after.share_up",
        count("base.hits").alias("base_bars"), F.col("base.mean_return").alias("base_return"), F.col("base.share_up").alias("base_share_up"),
    )
