"""Candlestick pattern jobs over hourly current bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.functions.columns import BAR_VALUES
from candlewick.operators import patterns as P
from candlewick.plans.common import hourly_bars


def _flags(spark: SparkSession, data_dir: str, names) -> DataFrame:
    return P.with_patterns(hourly_bars(spark, data_dir), names).select("symbol", "ts", *names)


def doji_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doji, long-legged, dragonfly and gravestone doji flags."""
    return _flags(spark, data_dir, P.DOJI)


def hammer_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hammer, hanging man, shooting star and inverted hammer flags."""
    return _flags(spark, data_dir, P.HAMMER)


def marubozu_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marubozu flags overall and by colour."""
    return _flags(spark, data_dir, P.MARUBOZU)


def two_bar_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engulfing, harami, dark cloud cover and piercing flags."""
    return _flags(spark, data_dir, P.TWO_BAR)


def three_bar_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning and evening star, three white soldiers, three black crows."""
    return _flags(spark, data_dir, P.THREE_BAR)


def all_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 21 candlestick flags on every hourly bar, with the bar values."""
    bars = hourly_bars(spark, data_dir)
    return P.with_patterns(bars).select("symbol", "ts", *BAR_VALUES, *P.ALL_PATTERNS)


def pattern_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of each pattern per symbol, zero counts included."""
    return P.pattern_summary(P.with_patterns(hourly_bars(spark, data_dir)))


def pattern_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, the number of bullish, bearish and reversal flags that fire."""
    return P.pattern_counts(P.with_patterns(hourly_bars(spark, data_dir)))


def pattern_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices moved 1, 5, 10 and 20 bars after each pattern, next to all bars."""
    return P.pattern_outcomes(P.with_patterns(hourly_bars(spark, data_dir)))
