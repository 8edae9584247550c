"""Technical indicators that trailing window frames express directly.

Each function appends columns to a bar DataFrame and takes the series key
columns (``("symbol",)`` for hourly bars). All frames of a function use the same
window spec, so Spark evaluates them in one Window operator after one exchange.
Recurrences (EMA, MACD, RSI, ATR) live in :mod:`candlewick.operators.recurrences`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import div, guarded_greatest, guarded_least, roll, series_window

SMA_PERIODS = (5, 10, 20, 50, 100, 200)
MOMENTUM_PERIODS = (5, 10, 20)
VOLATILITY_PERIODS = (5, 10, 20)

# Human-readable descriptions attached to indicator columns as metadata.
DESCRIPTIONS = {
    **{f"sma_{n}": f"Simple Moving Average ({n})" for n in SMA_PERIODS},
    **{f"ema_{n}": f"Exponential Moving Average ({n})" for n in (12, 26, 50, 100)},
    "sma_cross_20_50": "SMA 20/50 Crossover",
    "ema_cross_12_26": "EMA 12/26 Crossover",
    "macd": "MACD Line",
    "macd_signal": "MACD Signal Line",
    "macd_histogram": "MACD Histogram",
    "macd_cross": "MACD Crossover Signal",
    "rsi_14": "Relative Strength Index (14)",
    "rsi_21": "Relative Strength Index (21)",
    "rsi_oversold": "RSI Oversold Signal",
    "rsi_overbought": "RSI Overbought Signal",
    "rsi_divergence": "RSI Divergence Signal",
    "stoch_k": "Stochastic %K",
    "stoch_d": "Stochastic %D",
    "williams_r": "Williams %R",
    "bb_upper": "Bollinger Band Upper",
    "bb_middle": "Bollinger Band Middle",
    "bb_lower": "Bollinger Band Lower",
    "bb_width": "Bollinger Band Width",
    "bb_position": "Bollinger Band Position",
    "atr": "Average True Range",
    "obv": "On Balance Volume",
    "vwap": "Volume Weighted Average Price",
    "volume_sma_20": "Volume Simple Moving Average (20)",
    "volume_ratio": "Volume Ratio",
    "price_range": "Price Range",
    "body_size": "Candle Body Size",
    "upper_shadow": "Upper Shadow",
    "lower_shadow": "Lower Shadow",
    **{f"momentum_{n}": f"Price Momentum ({n})" for n in MOMENTUM_PERIODS},
    **{f"volatility_{n}": f"Price Volatility ({n})" for n in VOLATILITY_PERIODS},
    "support_20": "Support Level (20)",
    "resistance_20": "Resistance Level (20)",
    "trend_strength": "Trend Strength",
}


def with_returns(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """``ret = c/c1 - 1`` and ``log_return = ln(c/c1)`` (NULL if not positive)."""
    w = series_window(keys)
    ratio = div(F.col("close"), F.lag("close").over(w))
    return bars.withColumn("ret", ratio - 1).withColumn(
        "log_return", F.when(ratio > 0, F.log(ratio))
    )


def candle_geometry(bars: DataFrame) -> DataFrame:
    """Body and shadows; NULL when open or close is."""
    return (
        bars.withColumn("body_size", F.abs(F.col("close") - F.col("open")))
        .withColumn("upper_shadow", F.col("high") - guarded_greatest("open", "close"))
        .withColumn("lower_shadow", guarded_least("open", "close") - F.col("low"))
    )


def base_features(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """The twelve columns every stored series carries.

    Returns, 20-row return volatility, high/low ratio, candle geometry, 20-row
    volume mean and ratio, and 20/50/200-row means of close.
    """
    w = series_window(keys)
    df = with_returns(bars, keys)
    df = candle_geometry(df)
    return (
        df.withColumn("volatility", roll(F.stddev_samp, "ret", 20, w))
        .withColumn("high_low_ratio", div("high", "low"))
        .withColumn("volume_ma", roll(F.avg, "volume", 20, w))
        .withColumn("volume_ratio", div("volume", "volume_ma"))
        .withColumn("ma_20", roll(F.avg, "close", 20, w))
        .withColumn("ma_50", roll(F.avg, "close", 50, w))
        .withColumn("ma_200", roll(F.avg, "close", 200, w))
    )


def bollinger(bars: DataFrame, keys: Sequence[str] = ("symbol",), n: int = 20, k: float = 2.0) -> DataFrame:
    """Bollinger bands: n-row mean close +- k population deviations, width, position."""
    w = series_window(keys)
    mid = roll(F.avg, "close", n, w)
    sd = roll(F.stddev_pop, "close", n, w)
    df = bars.withColumn("bb_middle", mid).withColumn("_bb_sd", sd)
    df = df.withColumn("bb_upper", F.col("bb_middle") + k * F.col("_bb_sd")).withColumn(
        "bb_lower", F.col("bb_middle") - k * F.col("_bb_sd")
    )
    return (
        df.withColumn("bb_width", 100 * div(F.col("bb_upper") - F.col("bb_lower"), F.col("bb_middle")))
        .withColumn(
            "bb_position",
            div(F.col("close") - F.col("bb_lower"), F.col("bb_upper") - F.col("bb_lower")),
        )
        .drop("_bb_sd")
    )


def stochastic_williams(bars: DataFrame, keys: Sequence[str] = ("symbol",), n: int = 14, d: int = 3) -> DataFrame:
    """Stochastic %K and %D and Williams %R over n-row highest high and lowest low."""
    w = series_window(keys)
    df = bars.withColumn("_hh", roll(F.max, "high", n, w)).withColumn("_ll", roll(F.min, "low", n, w))
    rng = F.col("_hh") - F.col("_ll")
    df = df.withColumn("stoch_k", 100 * div(F.col("close") - F.col("_ll"), rng)).withColumn(
        "williams_r", -100 * div(F.col("_hh") - F.col("close"), rng)
    )
    return df.withColumn("stoch_d", roll(F.avg, "stoch_k", d, w)).drop("_hh", "_ll")


def volume_indicators(bars: DataFrame, keys: Sequence[str] = ("symbol",), vwap_n: int = 14, sma_n: int = 20) -> DataFrame:
    """On-balance volume, rolling VWAP, volume mean and ratio.

    OBV is a running sum from the first row; a null volume adds 0 and only a
    known fall in close subtracts.
    """
    w = series_window(keys)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    falling = F.col("close") < F.lag("close").over(w)
    signed = F.when(falling, -F.col("volume")).otherwise(F.col("volume"))
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3
    frame = w.rowsBetween(1 - vwap_n, 0)
    both = tp.isNotNull() & F.col("volume").isNotNull()
    full = F.count(F.when(both, 1)).over(frame) == vwap_n
    vwap = F.when(full, div(F.sum(tp * F.col("volume")).over(frame), F.sum("volume").over(frame)))
    df = bars.withColumn("_signed_volume", F.coalesce(signed, F.lit(0.0)))
    return (
        df.withColumn("obv", F.sum("_signed_volume").over(running))
        .withColumn("vwap", vwap)
        .withColumn("volume_sma_20", roll(F.avg, "volume", sma_n, w))
        .withColumn("volume_ratio", div("volume", "volume_sma_20"))
        .drop("_signed_volume")
    )


def trend_levels(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """SMAs, momentum, return volatility, support and resistance, trend strength."""
    w = series_window(keys)
    df = bars
    for n in SMA_PERIODS:
        df = df.withColumn(f"sma_{n}", roll(F.avg, "close", n, w))
    for n in MOMENTUM_PERIODS:
        df = df.withColumn(f"momentum_{n}", div(F.col("close"), F.lag("close", n).over(w)) - 1)
    if "ret" not in df.columns:
        df = df.withColumn("ret", div(F.col("close"), F.lag("close").over(w)) - 1)
    for n in VOLATILITY_PERIODS:
        df = df.withColumn(f"volatility_{n}", roll(F.stddev_samp, "ret", n, w))
    return (
        df.withColumn("support_20", roll(F.min, "low", 20, w))
        .withColumn("resistance_20", roll(F.max, "high", 20, w))
        .withColumn("trend_strength", div(F.abs(F.col("sma_20") - F.col("sma_50")), F.col("sma_50")))
        .withColumn("price_range", F.col("high") - F.col("low"))
    )


def sma_cross(df: DataFrame) -> DataFrame:
    """1 while the 20-row SMA is above the 50-row SMA, else -1 (a state)."""
    return df.withColumn(
        "sma_cross_20_50", F.when(F.col("sma_20") > F.col("sma_50"), 1).otherwise(-1)
    )


def trend_levels_sma(bars: DataFrame, periods: Sequence[int], keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Only the chosen n-row means of close, named ``sma_n``."""
    w = series_window(keys)
    df = bars
    for n in periods:
        df = df.withColumn(f"sma_{n}", roll(F.avg, "close", n, w))
    return df
