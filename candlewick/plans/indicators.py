"""Indicator jobs over hourly current bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import BAR_VALUES, series_window
from candlewick.operators import features as FE
from candlewick.operators import indicators as I
from candlewick.operators import periods as P
from candlewick.operators.drift import distribution_shift
from candlewick.operators.feature_prep import LEAST_FILLED
from candlewick.operators.recurrences import with_recurrences
from candlewick.plans.common import hourly_bars
from candlewick.session import ship_code


def base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve basic features of every hourly series."""
    bars = hourly_bars(spark, data_dir)
    return I.base_features(bars).select("symbol", "ts", *BAR_VALUES, *FE.BASE_FEATURES)


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bollinger bands over 20 bars, two population deviations."""
    df = I.bollinger(hourly_bars(spark, data_dir))
    return df.select("symbol", "ts", "bb_upper", "bb_middle", "bb_lower", "bb_width", "bb_position")


def stochastic_williams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stochastic %K, %D and Williams %R over 14 bars."""
    df = I.stochastic_williams(hourly_bars(spark, data_dir))
    return df.select("symbol", "ts", "stoch_k", "stoch_d", "williams_r")


def volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-balance volume, 14-bar VWAP, 20-bar volume mean and ratio."""
    df = I.volume_indicators(hourly_bars(spark, data_dir))
    return df.select("symbol", "ts", "obv", "vwap", "volume_sma_20", "volume_ratio")


def trend_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMAs, momentum, return volatility, support, resistance, trend strength."""
    df = I.trend_levels(hourly_bars(spark, data_dir))
    cols = [
        *[f"sma_{n}" for n in I.SMA_PERIODS],
        *[f"momentum_{n}" for n in I.MOMENTUM_PERIODS],
        *[f"volatility_{n}" for n in I.VOLATILITY_PERIODS],
        "support_20",
        "resistance_20",
        "trend_strength",
        "price_range",
    ]
    return df.select("symbol", "ts", *cols)


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """EMAs of close over 12, 26, 50 and 100 bars and the two cross states."""
    ship_code(spark)
    bars = hourly_bars(spark, data_dir).select("symbol", "ts", "close")
    df = I.sma_cross(I.trend_levels_sma(bars, (20, 50)))
    df = FE.ema_crosses(with_recurrences(df, ("ema",)))
    return df.select(
        "symbol", "ts", "ema_12", "ema_26", "ema_50", "ema_100", "sma_cross_20_50", "ema_cross_12_26"
    )


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line, signal line, histogram and cross state."""
    ship_code(spark)
    bars = hourly_bars(spark, data_dir).select("symbol", "ts", "close")
    df = FE.macd_cross(with_recurrences(bars, ("macd",)))
    return df.select("symbol", "ts", "macd", "macd_signal", "macd_histogram", "macd_cross")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI over 14 and 21 bars, zone flags and the 10-bar divergence signal."""
    ship_code(spark)
    bars = hourly_bars(spark, data_dir).select("symbol", "ts", "close")
    df = FE.rsi_zones(with_recurrences(bars, ("rsi",)))
    return df.select("symbol", "ts", "rsi_14", "rsi_21", "rsi_oversold", "rsi_overbought", "rsi_divergence")


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """True range and 14-bar average true range with a zero warm-up."""
    ship_code(spark)
    bars = hourly_bars(spark, data_dir).select("symbol", "ts", "high", "low", "close")
    return with_recurrences(bars, ("atr",)).select("symbol", "ts", "true_range", "atr")


def indicator_periods(
    spark: SparkSession,
    data_dir: str,
    sma: Sequence[int] = (7, 14, 30),
    ema: Sequence[int] = (9, 30),
    rsi: Sequence[int] = (9, 21),
    macd: tuple[int, int, int] = (5, 35, 5),
    atr: Sequence[int] = (7,),
) -> DataFrame:
    """Moving averages, RSI, MACD (fast, slow, signal) and ATR over periods of the caller's choice."""
    return P.chosen_periods(hourly_bars(spark, data_dir), sma, ema, rsi, macd, atr)


def indicator_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every technical indicator with its description, how many bars have it, and whether models can use it.

    Descriptions come from the indicator table's own column metadata.
    """
    table = all_indicators(spark, data_dir)
    told = {f.name: f.metadata["description"] for f in table.schema if "description" in f.metadata}
    counts = table.agg(F.count("*").alias("bars"), F.array(*(F.struct(F.lit(c).alias("indicator"), F.lit(text).alias("description"), F.count(c).alias("non_null")) for c, text in told.items())).alias("counted"))
    share = F.try_divide(F.col("non_null"), F.col("bars"))
    return (
        counts.select("bars", F.inline("counted"))
        .select("indicator", "description", "bars", "non_null", share.alias("non_null_share"))
        .withColumn("kept", F.coalesce(F.col("non_null_share") >= LEAST_FILLED, F.lit(False)))
    )


def all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every base feature and indicator on every hourly bar."""
    ship_code(spark)
    return FE.all_indicators(hourly_bars(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each symbol's indicators have moved in its last fifth of bars from those before, to see which models need a refit."""
    place, n = F.row_number().over(series_window()), F.count("*").over(Window.partitionBy("symbol"))
    table = all_indicators(spark, data_dir).withColumn("old", place <= F.floor(n * 4 / 5))
    told = list(I.DESCRIPTIONS)
    long = table.select("symbol", "old", *(F.col(c).cast("double").alias(c) for c in told)).unpivot(["symbol", "old"], told, "indicator", "value")
    return distribution_shift(long)


def signal_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven indicator columns used for trading decisions."""
    return FE.indicator_view(all_indicators(spark, data_dir), "signal")


def momentum_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Momentum columns per hourly bar: RSI, stochastic, Williams %R, momentum and MACD."""
    return FE.indicator_view(all_indicators(spark, data_dir), "momentum")


def volatility_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility columns per hourly bar: ATR, band width, rolling volatility, range and body."""
    return FE.indicator_view(all_indicators(spark, data_dir), "volatility")


def trend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend columns per hourly bar: moving averages, trend strength and cross states."""
    return FE.indicator_view(all_indicators(spark, data_dir), "trend")


def indicator_snapshot(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The last n bars of RSI, MACD, Bollinger and 20/50 SMAs per symbol.

    Indicators are computed on each whole series first; only then are the
    latest rows kept, so warm-up values are those of the full history.
    """
    ship_code(spark)
    bars = hourly_bars(spark, data_dir)
    df = I.bollinger(I.trend_levels_sma(bars, (20, 50)))
    # rows from here to the series end, on the same window as the indicators
    after = series_window(["symbol"]).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    df = df.withColumn("_rows_to_end", F.count(F.lit(1)).over(after))
    df = with_recurrences(df, ("macd", "rsi"))
    latest = df.filter(F.col("_rows_to_end") <= n)
    return latest.select(
        "symbol",
        "ts",
        "close",
        "rsi_14",
        "macd",
        "macd_signal",
        "macd_histogram",
        "bb_upper",
        "bb_middle",
        "bb_lower",
        "sma_20",
        "sma_50",
    )
