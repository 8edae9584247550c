"""Fit results as a table: merging registrations, picking versions, summaries.

Each record is one registration of a model version. Records apply in order of
``created_at`` then ``result_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.sources.stored import MergedTable, StoredTable

RECORD_ORDER = ("created_at", "result_id")
NUMERIC_VERSION = r"^[0-9]+(\.[0-9]+)*$"
OTHER_COLUMNS = (
    "model_type",
    "symbol",
    "description",
    "tags",
    "hyperparameters",
    "training_data_info",
    "created_at",
    "file_size_mb",
)


def record_store(spark: SparkSession, path: str) -> StoredTable:
    """The stored fit records, from which the merged rows are derived."""
    return StoredTable(
        spark, path, keys=("result_id", "copy"), order=("created_at",), partition="model_type_part", partition_source="model_type"
    )


def numbered(records: DataFrame) -> DataFrame:
    """Records as rows of the record table: a repeated record counts again, a replayed batch doesn't."""
    copy = F.row_number().over(Window.partitionBy("result_id").orderBy("created_at", "model_name", "version"))
    return records.withColumn("copy", copy).withColumn("model_type_part", F.coalesce("model_type", F.lit("unknown")))


def version_parts(version: Column) -> Column:
    """A dotted numeric version as an integer array; NULL for anything else."""
    return F.when(
        version.rlike(NUMERIC_VERSION),
        F.transform(F.split(version, r"\."), lambda p: p.cast("bigint")),
    )


def next_version(greatest_parts: Column) -> Column:
    """The version after the greatest numeric one: bump the last part, or 1.0.0."""
    bumped = F.concat_ws(
        ".",
        F.transform(
            greatest_parts,
            lambda p, i: F.when(i == F.size(greatest_parts) - 1, p + 1).otherwise(p).cast("string"),
        ),
    )
    return F.when(greatest_parts.isNull(), F.lit("1.0.0")).otherwise(bumped)


def next_versions(records: DataFrame) -> DataFrame:
    """``(model_name, next_version)``: what a new fit of each known name would be called."""
    parts = records.select("model_name", version_parts(F.col("version")).alias("_parts"))
    return parts.groupBy("model_name").agg(next_version(F.max("_parts")).alias("next_version"))


def merge_records(records: DataFrame) -> DataFrame:
    """One row per (model_name, version) with merged metrics and the next version.

    Metrics are exploded to one row per key and resolved newest-wins, so a
    version's map is assembled from aggregates rather than in one task. Other
    columns come from the latest record; ``registrations`` counts records.
    ``first_created_at`` and ``first_result_id`` identify the first record.
    """
    order = F.struct(*RECORD_ORDER)
    key = ["model_name", "version"]
    latest = records.groupBy(*key).agg(
        F.max_by(F.struct(*OTHER_COLUMNS, "result_id"), order).alias("_r"),
        F.count(F.lit(1)).alias("registrations"),
        F.min_by(F.struct(*RECORD_ORDER), order).alias("_first"),
    )
    metric_rows = records.select(*key, *RECORD_ORDER, F.explode("metrics").alias("metric", "value"))
    metrics = (
        metric_rows.groupBy(*key, "metric")
        .agg(F.max_by("value", order).alias("value"))
        .groupBy(*key)
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("metric", "value")))).alias("metrics"))
    )
    merged = latest.join(metrics, key, "left").join(next_versions(records), "model_name", "left")
    return merged.select(
        "model_name",
        "version",
        F.col("_r.model_type").alias("model_type"),
        F.col("_r.symbol").alias("symbol"),
        F.col("_r.description").alias("description"),
        F.col("_r.tags").alias("tags"),
        F.coalesce("metrics", F.create_map().cast("map<string,double>")).alias("metrics"),
        F.col("_r.hyperparameters").alias("hyperparameters"),
        F.col("_r.training_data_info").alias("training_data_info"),
        F.col("_r.created_at").alias("created_at"),
        F.col("_r.file_size_mb").alias("file_size_mb"),
        "registrations",
        "next_version",
        F.col("_first.created_at").alias("first_created_at"),
        F.col("_first.result_id").alias("first_result_id"),
        F.col("_r.result_id").alias("last_result_id"),
    )


MERGED_COLUMNS = (
    "model_name",
    "version",
    "model_type",
    "symbol",
    "description",
    "tags",
    "metrics",
    "hyperparameters",
    "training_data_info",
    "created_at",
    "file_size_mb",
    "registrations",
    "next_version",
)


def best_versions(merged: DataFrame, metric: str = "silhouette_score", higher_is_better: bool = True) -> DataFrame:
    """Per model name, the best version by a metric and the newest version.

    Versions without the metric are skipped; a tie goes to the version
    registered first. Names without the metric have no row.
    """
    value = F.col("metrics").getItem(metric)
    score = value if higher_is_better else -value
    tie = F.struct(score.alias("s"), (-F.unix_micros("first_created_at")).alias("t"), (-F.col("first_result_id")).alias("r"))
    scored = merged.filter(value.isNotNull())
    best = scored.groupBy("model_name").agg(
        F.max_by(F.struct(F.col("version").alias("v"), value.alias("x")), tie).alias("_b")
    )
    newest = merged.groupBy("model_name").agg(
        F.max_by("version", F.struct("created_at", "last_result_id")).alias("newest_version")
    )
    return best.join(newest, "model_name", "left").select(
        "model_name",
        F.col("_b.v").alias("best_version"),
        F.col("_b.x").alias("best_value"),
        "newest_version",
    )


def summary(merged: DataFrame) -> DataFrame:
    """Counts, total size and newest registration per model type and overall."""
    return merged.rollup("model_type").agg(
        F.count(F.lit(1)).alias("models"),
        F.count_distinct("model_name").alias("distinct_names"),
        F.sum("file_size_mb").alias("total_size_mb"),
        F.max("created_at").alias("latest_created_at"),
    )


#: Partitions of the stored metrics.
METRIC_PARTS = 16


def metric_store(spark: SparkSession, path: str) -> MergedTable:
    """First, last and all records of every metric of stored fits; the row without a metric has those of the fit itself."""
    rules = {"first": "min", "last": "max", "records": "union"}
    return MergedTable(spark, path, ("model_name", "version", "metric"), rules, partition="part")


def metrics_as_rows(records: DataFrame) -> DataFrame:
    """Fit records as rows of the metric table. A record counts once, however often it comes."""
    key = ["model_name", "version"]
    rows = records.select(*key, *RECORD_ORDER, F.explode("metrics").alias("metric", "value"))
    fits = records.select(*key, *RECORD_ORDER, F.lit(None).cast("string").alias("metric"), F.lit(None).cast("double").alias("value"))
    carried = F.struct(*RECORD_ORDER, "value")
    part = F.pmod(F.xxhash64("model_name"), F.lit(METRIC_PARTS)).cast("int").alias("part")
    return rows.unionByName(fits).select(*key, "metric", carried.alias("first"), carried.alias("last"), F.array("result_id").alias("records"), part)


def metric_history(stored: DataFrame) -> DataFrame:
    """Per metric of a fit: its current value, the one it was registered with, and how often it was updated."""
    key = ["model_name", "version"]
    fits = stored.where("metric is null").select(*key, F.col("first.result_id").alias("_registered"))
    at_first = F.col("first.result_id") == F.col("_registered")
    return stored.where("metric is not null").join(fits, key).select(
        *key,
        "metric",
        F.col("last.value").alias("value"),
        F.when(at_first, F.col("first.value")).alias("registered_value"),
        (F.size("records") - at_first.cast("int")).cast("long").alias("updates"),
        F.col("last.created_at").alias("updated_at"),
    )
