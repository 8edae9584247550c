"""The nightly run: delivered files in, current indicators and trading signals out.

A night's files are ingested into the stored bars. Only series whose stored
bars really change are refreshed, from the first changed bar on; files that
came before change nothing and write nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import BAR_VALUES
from candlewick.operators import features as FE
from candlewick.operators import ingest as G
from candlewick.operators import patterns as P
from candlewick.operators import store as S
from candlewick.operators.refresh import refreshed, state_table, to_save
from candlewick.operators.strategy import threshold_signal
from candlewick.sources.stored import StoredTable

#: Indicators that the report shows, and bars that a pattern looks back at most.
REPORTED = ("rsi_14", "macd_cross", "sma_cross_20_50", "ema_cross_12_26", "bb_position")
PATTERN_ROWS = 25
#: Columns of the report.
REPORT = (
    "symbol string, last_ts timestamp, bars long, close double, rsi_14 double, macd_cross int, sma_cross_20_50 int, "
    "ema_cross_12_26 int, bb_position double, bullish int, bearish int, signal int"
)


def newer_rows(rows: DataFrame, stored: StoredTable) -> DataFrame:
    """One row per key of ``rows``, without those that the stored table has already or has from a newer file."""
    rows = stored.with_partition(stored.newest_per_key(rows))
    if not stored.exists():
        return rows
    held = stored.read_partitions(rows).select(*stored.keys, F.struct(*stored.order).alias("_held"))
    later = F.col("_held").isNull() | (F.struct(*stored.order) > F.col("_held"))
    return rows.join(held, stored.keys, "left").where(later).drop("_held")


def hourly_stored(spark: SparkSession, folder: str) -> DataFrame:
    return G.bar_store(spark, f"{folder}/bars").read().where("bar_interval = '1h'")


def run_night(spark: SparkSession, deliveries: DataFrame, folder: str) -> bool:
    """Bring the tables under ``folder`` up to date with delivered files; returns whether a bar changed.

    Writes ``bars``, ``features`` (every indicator value that isn't null),
    ``states`` and, with batch and reason, the rejected files in ``quarantine``.
    """
    bars, quarantine = G.bar_store(spark, f"{folder}/bars"), G.quarantine_store(spark, f"{folder}/quarantine")
    features, states = S.feature_table(spark, f"{folder}/features"), state_table(spark, f"{folder}/states")
    accepted, rejected = G.split_files(deliveries)
    quarantine.upsert(newer_rows(rejected, quarantine).persist())
    newer = newer_rows(accepted, bars).checkpoint()
    if newer.isEmpty():
        return False
    bars.upsert(newer)
    changed = newer.where("bar_interval = '1h'").groupBy("symbol").agg(F.min("ts").alias("from_ts")).checkpoint()
    if changed.isEmpty():
        return True
    rows = refreshed(hourly_stored(spark, folder), states, changed).persist()
    values = S.wide_to_long(rows, FE.FEATURE_COLUMNS, F.current_timestamp())
    # a value that a revision takes away must go too, so all later values of the series are replaced
    stays = lambda old: old.join(changed, "symbol", "left").where("from_ts is null or ts < from_ts").drop("from_ts")
    features.replace(values, stays)
    states.upsert(to_save(rows, time.time_ns() // 1000))
    rows.unpersist()
    return True


def newest_signals(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """One row per symbol with hourly bars: its newest bar's indicators, patterns and pattern signal."""
    bars = hourly_stored(spark, folder).select("symbol", "ts", *BAR_VALUES)
    last = bars.groupBy("symbol").agg(F.max("ts").alias("ts"), F.count("*").alias("bars"))
    from_end = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("ts")))
    recent = bars.withColumn("_from_end", from_end).where(F.col("_from_end") <= PATTERN_ROWS).drop("_from_end")
    counts = P.pattern_counts(P.with_patterns(recent)).drop("reversal")
    values = S.feature_table(spark, f"{folder}/features").read().where(F.col("feature_name").isin(*REPORTED))
    shown = values.join(last.select("symbol", "ts"), ["symbol", "ts"]).groupBy("symbol").pivot("feature_name", list(REPORTED)).agg(F.max("feature_value"))
    found = last.join(recent.select("symbol", "ts", "close"), ["symbol", "ts"]).join(counts, ["symbol", "ts"]).join(shown, "symbol", "left")
    strength = F.col("bullish") - F.col("bearish")
    return found.select(
        "symbol", F.col("ts").alias("last_ts"), "bars", "close", "rsi_14", *(F.col(c).cast("int").alias(c) for c in REPORTED[1:4]), "bb_position",
        "bullish", "bearish", threshold_signal(strength, threshold, -threshold, inclusive=True).alias("signal"),
    )
