"""Jobs over the table of model and strategy fit results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import fit_results as FR
from candlewick.plans.common import table
from candlewick.session import run_folder


def merged_fit_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return FR.merge_records(table(spark, data_dir, "fit_results"))


def fit_results_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fit records into a table and merge what it holds per model name and version.

    The table holds the records themselves, so metrics and counts of earlier
    batches stay in the merged rows when a later batch arrives.
    """
    stored = FR.record_store(spark, f"{run_folder(spark, 'fit_results')}/fit_results")
    stored.upsert(FR.numbered(table(spark, data_dir, "fit_results")))
    return FR.merge_records(stored.read()).select(*FR.MERGED_COLUMNS)


def fit_metrics_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fit records to the stored metrics of fits, quarter by quarter, and show how each metric changed since its registration."""
    stored = FR.metric_store(spark, f"{run_folder(spark, 'fit_metrics')}/metrics")
    records = table(spark, data_dir, "fit_results")
    quarter = F.date_trunc("quarter", "created_at")
    for row in records.select(quarter.alias("at")).distinct().orderBy("at").collect():
        stored.upsert(FR.metrics_as_rows(records.where(quarter == row["at"])))
    return FR.metric_history(stored.read())


def fit_results_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model name, the best version by silhouette score and the newest version."""
    return FR.best_versions(merged_fit_results(spark, data_dir))


def fit_results_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, size and distinct names per model type, plus a total row."""
    return FR.summary(merged_fit_results(spark, data_dir))
