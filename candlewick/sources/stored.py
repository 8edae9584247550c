"""Keyed Parquet tables that jobs upsert into.

A stored table is a folder of Parquet files partitioned by a date column. An
upsert keeps, per key, the row that is newest by an ordering; only partitions
the batch touches are read and rewritten. Merged partitions are first written
to a staging folder of this run, which cuts the lineage to the old files, and
then replace the touched partitions with a dynamic partition overwrite. One
writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


class StoredTable:
    """A keyed table at ``path`` with newest-wins upserts.

    ``order`` names the columns that decide which row of a key is newest
    (compared in order, larger wins). ``partition`` is the date column the
    files are partitioned by, derived from ``partition_source``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        partition: str = "date",
        partition_source: str = "ts",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.partition = partition
        self.partition_source = partition_source

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def _in_partitions(self, values: list) -> Column:
        """Whether a row lies in one of the partitions; a null value names the partition of null."""
        column = F.col(self.partition)
        named = column.isin([v for v in values if v is not None])
        return named | column.isNull() if None in values else named

    def read_partitions(self, rows: DataFrame) -> DataFrame:
        """The stored rows of the partitions that ``rows`` fall in; the scan reads no others."""
        touched = [r[0] for r in self.with_partition(rows).select(self.partition).distinct().collect()]
        return self.read().where(self._in_partitions(touched))

    def with_partition(self, df: DataFrame) -> DataFrame:
        if self.partition in df.columns:
            return df
        return df.withColumn(self.partition, F.to_date(F.col(self.partition_source)))

    def newest_per_key(self, df: DataFrame) -> DataFrame:
        """One row per key: the one with the largest ordering.

        Written as a ``max_by`` aggregate so duplicates combine map-side.
        """
        values = [c for c in df.columns if c not in self.keys]
        best = F.max_by(F.struct(*values), F.struct(*self.order))
        return df.groupBy(*self.keys).agg(best.alias("_row")).select(
            *self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]
        )

    def _write_partitioned(self, df: DataFrame, path: str) -> None:
        """Write by partition column, with AQE sizing the files of each partition.

        The rebalance hint shuffles rows by partition value so each date is
        written by few tasks (large dates are split to the advisory size)
        instead of every task writing a small file into every date.
        """
        df.hint("rebalance", self.partition).write.mode("overwrite").partitionBy(self.partition).parquet(path)

    def _replace_partitions(self, merged: DataFrame) -> None:
        staging = f"{self.path}__staging/{uuid.uuid4().hex}"
        self._write_partitioned(merged, staging)
        staged = self.spark.read.parquet(staging)
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition)
            .parquet(self.path)
        )
        remove_own_folder(self.spark, staging)

    def upsert(self, batch: DataFrame) -> None:
        """Merge ``batch`` into the table; replaying a batch changes nothing.

        An empty batch leaves the table as it is. The emptiness check and the
        merge both read ``batch``; callers whose batch is an expensive plan
        persist it first.
        """
        if batch.isEmpty():
            return
        batch = self.with_partition(batch)
        if self.exists():
            old = self.read()
            # one value per day or symbol of the batch, so the scan reads those partitions only
            touched = [r[0] for r in batch.select(self.partition).distinct().collect()]
            old = old.where(self._in_partitions(touched))
            batch = old.unionByName(batch.select(*old.columns))
        self._replace_partitions(self.newest_per_key(batch))

    def replace(self, rows: DataFrame, stays: Callable[[DataFrame], DataFrame]) -> None:
        """Put ``rows`` in place of stored ones.

        Of the partitions that ``rows`` fall in, the stored rows that ``stays``
        returns are kept; other partitions are neither read nor written.
        """
        if rows.isEmpty():
            return
        rows = self.with_partition(rows)
        if self.exists():
            rows = stays(self.read_partitions(rows)).select(*rows.columns).unionByName(rows)
        self._replace_partitions(rows)

    def rewrite(self, keep) -> None:
        """Rewrite the whole table with only the rows matching ``keep``.

        If none match, one file without rows keeps the table's columns readable.
        """
        kept = self.read().filter(keep)
        if kept.isEmpty():
            nothing = self.spark.createDataFrame([], kept.schema)
            nothing.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.path)
            return
        staging = f"{self.path}__staging/{uuid.uuid4().hex}"
        self._write_partitioned(kept, staging)
        self.spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            self.partition
        ).parquet(self.path)
        remove_own_folder(self.spark, staging)


class MergedTable(StoredTable):
    """A keyed table whose columns merge by rules of their own instead of newest wins.

    ``rules`` maps each value column to ``min``, ``max`` or ``union`` (of
    arrays, as sets). None of them depends on the order of batches or changes
    when a batch comes again.
    """

    RULES = {
        "min": F.min,
        "max": F.max,
        "union": lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))),
    }

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], rules: dict[str, str], partition: str):
        super().__init__(spark, path, keys, (), partition=partition)
        self.rules = rules

    def newest_per_key(self, df: DataFrame) -> DataFrame:
        """One row per key, its columns merged by their rules."""
        merged = df.groupBy(*self.keys, self.partition).agg(*(self.RULES[rule](c).alias(c) for c, rule in self.rules.items()))
        return merged.select(*df.columns)
