"""Inputs shared by the jobs: raw tables, current bars and hourly bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators.bars import current_bars, hourly
from candlewick.session import ensure_checkpoint_dir, use_utc
from candlewick.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    return read_table(spark, data_dir, name)


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars: the newest delivered version of every bar."""
    return current_bars(table(spark, data_dir, "bar_deliveries"))


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly current bars, one series per symbol.

    The interval filter sits above the dedup aggregate on one of its grouping
    keys, so Catalyst pushes it into the Parquet scan.
    """
    return hourly(current(spark, data_dir))
