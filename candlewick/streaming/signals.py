"""Hourly bars and their trading signals, kept current while trades arrive in any order.

Each micro-batch adds its trades to a stored trade table, rebuilds the hours
that they fall in from all stored trades of those hours, and refreshes the
signals of their symbols from the first such hour on. A trade may arrive any
time late or again: hours are always built from the distinct trades that the
table holds, so replaying a micro-batch after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.bars import bars_from_trades
from candlewick.operators.features import SIGNAL_VIEW
from candlewick.operators.refresh import refreshed, state_table, to_save
from candlewick.sources.stored import StoredTable
from candlewick.sources.tables import TICKS
from candlewick.streaming.files import file_stream


def _tables(spark: SparkSession, folder: str) -> tuple[StoredTable, StoredTable, StoredTable]:
    keyed = lambda name: StoredTable(spark, f"{folder}/{name}", ("symbol", "ts"), ("refresh",))
    return keyed("bars"), keyed("signals"), state_table(spark, f"{folder}/states")


def apply_trades(spark: SparkSession, trades: DataFrame, folder: str, number: int) -> None:
    """Bring the tables under ``folder`` up to date with more trades; ``number`` grows with every set."""
    bars, signals, states = _tables(spark, folder)
    trades = trades.select("symbol", "ts", "tick_id", "price", "size", F.to_date("ts").alias("date")).persist()
    try:
        days = [r[0] for r in trades.select("date").distinct().collect()]
        if not days:
            return
        trades.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(f"{folder}/trades")
        hours = trades.select("symbol", F.date_trunc("hour", "ts").alias("hour")).distinct()
        held = spark.read.parquet(f"{folder}/trades").where(F.col("date").isin(days)).withColumn("hour", F.date_trunc("hour", "ts"))
        rebuilt = bars_from_trades(held.join(hours, ["symbol", "hour"], "left_semi")).withColumn("refresh", F.lit(number)).persist()
        bars.upsert(rebuilt)
        changed = hours.groupBy("symbol").agg(F.min("hour").alias("from_ts"))
        rows = refreshed(bars.read(), states, changed, SIGNAL_VIEW).persist()
        signals.upsert(rows.select("symbol", "ts", "close", *SIGNAL_VIEW, F.lit(number).alias("refresh")))
        states.upsert(to_save(rows, number))
        rows.unpersist()
        rebuilt.unpersist()
    finally:
        trades.unpersist()


def start_tick_signals(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``source_dir`` into the tables under ``table_dir``."""
    ticks = file_stream(spark, TICKS, source_dir, files_per_batch)
    writer = ticks.writeStream.foreachBatch(lambda batch, number: apply_trades(spark, batch, table_dir, number))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_tick_signals(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per hourly bar with its close and trading signals."""
    return _tables(spark, table_dir)[1].read().select("symbol", "ts", "close", *SIGNAL_VIEW)
