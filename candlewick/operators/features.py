"""The full indicator table and the column sets derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import BAR_VALUES, flag
from candlewick.operators import indicators as I
from candlewick.operators.recurrences import with_recurrences

BASE_FEATURES = (
    "ret",
    "log_return",
    "volatility",
    "high_low_ratio",
    "body_size",
    "upper_shadow",
    "lower_shadow",
    "volume_ma",
    "volume_ratio",
    "ma_20",
    "ma_50",
    "ma_200",
)

INDICATORS = (
    *[f"sma_{n}" for n in I.SMA_PERIODS],
    "ema_12",
    "ema_26",
    "ema_50",
    "ema_100",
    "sma_cross_20_50",
    "ema_cross_12_26",
    "macd",
    "macd_signal",
    "macd_histogram",
    "macd_cross",
    "rsi_14",
    "rsi_21",
    "rsi_oversold",
    "rsi_overbought",
    "rsi_divergence",
    "stoch_k",
    "stoch_d",
    "williams_r",
    "bb_upper",
    "bb_middle",
    "bb_lower",
    "bb_width",
    "bb_position",
    "atr",
    "obv",
    "vwap",
    "volume_sma_20",
    "volume_ratio",
    "price_range",
    "body_size",
    "upper_shadow",
    "lower_shadow",
    *[f"momentum_{n}" for n in I.MOMENTUM_PERIODS],
    *[f"volatility_{n}" for n in I.VOLATILITY_PERIODS],
    "support_20",
    "resistance_20",
    "trend_strength",
)

# Every value column of the indicator table after the bar values, each once.
FEATURE_COLUMNS = tuple(dict.fromkeys((*BASE_FEATURES, *INDICATORS)))

INT_FEATURES = (
    "sma_cross_20_50",
    "ema_cross_12_26",
    "macd_cross",
    "rsi_oversold",
    "rsi_overbought",
    "rsi_divergence",
)

# Column sets of the four indicator views.
SIGNAL_VIEW = (
    "macd_cross",
    "rsi_oversold",
    "rsi_overbought",
    "rsi_divergence",
    "sma_cross_20_50",
    "ema_cross_12_26",
    "stoch_k",
    "stoch_d",
    "williams_r",
    "bb_position",
    "volume_ratio",
)
MOMENTUM_VIEW = (
    "rsi_14",
    "rsi_21",
    "stoch_k",
    "stoch_d",
    "williams_r",
    "momentum_5",
    "momentum_10",
    "momentum_20",
    "macd",
    "macd_signal",
)
VOLATILITY_VIEW = (
    "atr",
    "bb_width",
    "volatility_5",
    "volatility_10",
    "volatility_20",
    "price_range",
    "body_size",
)
TREND_VIEW = (
    "sma_20",
    "sma_50",
    "sma_200",
    "ema_12",
    "ema_26",
    "ema_50",
    "trend_strength",
    "sma_cross_20_50",
    "ema_cross_12_26",
)
VIEWS = {
    "signal": SIGNAL_VIEW,
    "momentum": MOMENTUM_VIEW,
    "volatility": VOLATILITY_VIEW,
    "trend": TREND_VIEW,
}


def ema_crosses(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "ema_cross_12_26", F.when(F.col("ema_12") > F.col("ema_26"), 1).otherwise(-1)
    )


def macd_cross(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "macd_cross", F.when(F.col("macd") > F.col("macd_signal"), 1).otherwise(-1)
    )


def rsi_zones(df: DataFrame) -> DataFrame:
    return df.withColumn("rsi_oversold", flag(F.col("rsi_14") < 30)).withColumn(
        "rsi_overbought", flag(F.col("rsi_14") > 70)
    )


def window_indicators(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Bars with the features and indicators that trailing windows express, in one stage."""
    df = bars.select(*keys, "ts", *BAR_VALUES)
    df = I.base_features(df, keys)
    df = I.trend_levels(df, keys)
    df = I.bollinger(df, keys)
    df = I.stochastic_williams(df, keys)
    df = I.volume_indicators(df, keys)
    return I.sma_cross(df)


def with_states_read(df: DataFrame) -> DataFrame:
    """Add the zones and cross states that follow from RSI, EMA and MACD."""
    return macd_cross(rsi_zones(ema_crosses(df)))


def all_indicators(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Bars with every base feature and indicator column, described in the columns' metadata.

    Window columns are computed first in one stage; the recurrences then run
    in a single grouped pass on the same series partitioning.
    """
    df = with_states_read(with_recurrences(window_indicators(bars, keys), ("ema", "macd", "rsi", "atr"), keys))
    told = lambda c: {"metadata": {"description": I.DESCRIPTIONS[c]}} if c in I.DESCRIPTIONS else {}
    return df.select(*keys, "ts", *BAR_VALUES, *(F.col(c).alias(c, **told(c)) for c in FEATURE_COLUMNS))


def indicator_view(indicators: DataFrame, view: str) -> DataFrame:
    """One of the signal, momentum, volatility or trend column sets."""
    cols = [c for c in VIEWS[view] if c in indicators.columns]
    return indicators.select("symbol", "ts", *cols)
