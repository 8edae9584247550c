"""Stored feature values: long table upserts, wide loads and retention."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import nan_to_null, utc_lit
from candlewick.sources.stored import StoredTable

FEATURE_KEYS = ("symbol", "ts", "feature_name")
FEATURE_ORDER = ("written_at", "write_id")
BAR_KEYS = ("symbol", "bar_interval", "ts")


def feature_table(spark, path: str) -> StoredTable:
    """The long feature table: one value per (symbol, ts, feature_name)."""
    return StoredTable(spark, path, FEATURE_KEYS, FEATURE_ORDER)


def bar_table(spark, path: str, order: Sequence[str] = ("received_at", "batch_id")) -> StoredTable:
    """The stored bar table: one row per (symbol, bar_interval, ts)."""
    return StoredTable(spark, path, BAR_KEYS, order)


def writes_as_rows(writes: DataFrame, source: str = "writes") -> DataFrame:
    """Feature writes as candidate table rows; null writes are skipped.

    A null write means "not computed", so it leaves any earlier value alone.
    """
    return writes.select(
        "symbol",
        "ts",
        "feature_name",
        nan_to_null("feature_value").alias("feature_value"),
        "write_id",
        "written_at",
        F.lit(source).alias("source"),
    ).filter(F.col("feature_value").isNotNull())


def wide_to_long(wide: DataFrame, columns: Sequence[str], written_at: Column, source: str = "indicators") -> DataFrame:
    """Unpivot indicator columns into feature rows written at the given time, skipping nulls."""
    long = wide.select(
        "symbol", "ts", *[F.col(c).cast("double").alias(c) for c in columns]
    ).unpivot(["symbol", "ts"], list(columns), "feature_name", "feature_value")
    return long.filter(F.col("feature_value").isNotNull()).select(
        "symbol",
        "ts",
        "feature_name",
        "feature_value",
        F.lit(None).cast("long").alias("write_id"),
        written_at.alias("written_at"),
        F.lit(source).alias("source"),
    )


def load_features(
    stored: DataFrame,
    names: Sequence[str],
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Chosen features in a date range, one row per (symbol, ts), one column each.

    The end date includes its whole UTC day. The name list fixes the pivot
    columns, so Spark needs no extra pass to find them.
    """
    cond = F.col("feature_name").isin(list(names))
    if start is not None:
        cond = cond & (F.col("ts") >= utc_lit(dt.datetime.combine(start, dt.time())))
    if end is not None:
        cond = cond & (F.col("ts") < utc_lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())))
    return (
        stored.filter(cond)
        .groupBy("symbol", "ts")
        .pivot("feature_name", list(names))
        .agg(F.max("feature_value"))
        .select("symbol", "ts", *[F.col(n).cast("double").alias(n) for n in names])
    )
