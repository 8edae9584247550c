"""Stored feature table kept up to date from a stream of feature writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import store as S
from candlewick.sources.tables import FEATURE_WRITES
from candlewick.streaming.files import file_stream



def start_feature_store(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert every micro-batch of writes; a late, older write never replaces a newer one."""
    writes = file_stream(spark, FEATURE_WRITES, source_dir, files_per_batch)
    store = S.feature_table(spark, table_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store.upsert(S.writes_as_rows(batch))
        finally:
            batch.unpersist()

    writer = writes.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_feature_store(spark: SparkSession, table_dir: str) -> DataFrame:
    return S.feature_table(spark, table_dir).read().select(
        "symbol", "ts", "feature_name", "feature_value", "write_id", "written_at"
    )
