"""From the indicator table to standardised feature points.

The feature matrix keeps indicator columns that are at least half non-null and
rows with no null among them. Feature groups pick columns by name; points are
standardised per symbol with population statistics, which are kept so new rows
can be scored the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.features import FEATURE_COLUMNS

# Name fragments (matched in the upper-cased column name) of each feature group.
GROUP_PATTERNS = {
    "momentum": ("RSI", "STOCH", "MOMENTUM", "MACD"),
    "volatility": ("VOLATILITY", "ATR", "BB_WIDTH"),
    "trend": ("SMA", "EMA", "TREND"),
    "volume": ("VOLUME", "OBV", "VWAP"),
    "returns": ("RETURN",),
}
CLUSTER_GROUPS = ("momentum", "volatility", "trend", "volume")
REGIME_GROUPS = ("momentum", "volatility", "volume", "returns")

#: Share of bars that must have a feature for models to use it.
LEAST_FILLED = 0.5


def kept_feature_columns(indicators: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, min_share: float = LEAST_FILLED) -> list[str]:
    """Columns with a non-null value in at least ``min_share`` of all rows.

    One aggregate row decides the schema; only counts reach the driver.
    """
    row = indicators.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(c) for c in columns]
    ).first()
    n = row["_n"]
    return [c for c in columns if n > 0 and row[c] >= min_share * n]


def dense_rows(indicators: DataFrame, kept: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Rows with no null among the kept columns, all as doubles, plus ``carry`` columns."""
    return indicators.dropna(subset=list(kept)).select(
        "symbol", "ts", *carry, *[F.col(c).cast("double").alias(c) for c in kept]
    )


def to_long(wide: DataFrame, columns: Sequence[str], name: str = "feature", value: str = "value") -> DataFrame:
    return wide.unpivot(["symbol", "ts"], list(columns), name, value)


def group_columns(columns: Sequence[str], groups: Sequence[str] = CLUSTER_GROUPS) -> list[str]:
    """Columns that belong to any chosen group, in sorted name order.

    If no column matches, all columns are used.
    """
    chosen = []
    for c in columns:
        up = c.upper()
        for g in groups:
            if any(p in up for p in GROUP_PATTERNS[g]) or (g == "returns" and c == "ret"):
                chosen.append(c)
                break
    return sorted(chosen) if chosen else sorted(columns)


def feature_stats(rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per-symbol mean and population deviation of each column.

    A grouped aggregate that combines map-side, so a hot symbol costs one
    partial row per partition; the result has one row per symbol.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"mean__{c}"), F.stddev_pop(c).alias(f"sd__{c}")]
    return rows.groupBy(*keys).agg(*aggs)


def zscore(x: Column, mean: Column, sd: Column) -> Column:
    """``(x - mean)/sd``; 0 where the deviation is 0."""
    return F.when(sd == 0, F.lit(0.0)).otherwise((x - mean) / sd)


def standardise(rows: DataFrame, columns: Sequence[str], stats: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Rows with ``z__col`` columns added, scaled by the given statistics.

    Rows of symbols missing from ``stats`` are dropped. The statistics table
    has one row per symbol, so Spark broadcasts it when it is small enough.
    """
    joined = rows.join(stats, list(keys), "inner")
    return joined.select(
        *rows.columns,
        *[zscore(F.col(c), F.col(f"mean__{c}"), F.col(f"sd__{c}")).alias(f"z__{c}") for c in columns],
        *[F.col(f"mean__{c}") for c in columns],
        *[F.col(f"sd__{c}") for c in columns],
    )


def points(scaled: DataFrame, columns: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One point per (symbol, ts): its z vector in the given column order, plus ``carry`` columns."""
    return scaled.select(
        "symbol", "ts", F.array(*[F.col(f"z__{c}") for c in columns]).alias("features"), *carry
    )


def standardised_long(scaled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long form: one row per point and feature with raw value, z and statistics."""
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(c).alias("value"),
                F.col(f"z__{c}").alias("z"),
                F.col(f"mean__{c}").alias("mean_"),
                F.col(f"sd__{c}").alias("sd_"),
            )
            for c in columns
        ]
    )
    return scaled.select("symbol", "ts", F.inline(entries))


def stand_in_label(ret: Column | str = "ret", volume_ratio: Column | str = "volume_ratio") -> Column:
    """Rule-based label 0..3: 2 if the return is positive, plus 1 if volume is above its mean."""
    r = F.col(ret) if isinstance(ret, str) else ret
    v = F.col(volume_ratio) if isinstance(volume_ratio, str) else volume_ratio
    return (F.when(r > 0, 2).otherwise(0) + F.when(v > 1, 1).otherwise(0)).cast("int")
