"""Jobs that write, read and expire the stored bar and feature tables.

Tables are written under the session's shared state folder
(``spark.checkpoint.dir``), one new folder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.columns import utc_lit
from candlewick.operators import features as FE
from candlewick.operators import quality as Q
from candlewick.operators import store as S
from candlewick.plans.common import current, hourly_bars, table
from candlewick.session import run_folder, ship_code

FEATURE_COLUMNS = ("symbol", "ts", "feature_name", "feature_value", "write_id", "written_at")
AS_OF = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the latest non-null feature write (what the stored table holds)."""
    rows = S.writes_as_rows(table(spark, data_dir, "feature_writes"))
    return S.feature_table(spark, "unused").newest_per_key(rows)


def features_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all feature writes into a new stored feature table and read it back.

    The batch is applied twice; the second pass is a replay and changes nothing.
    """
    store = S.feature_table(spark, f"{run_folder(spark, 'features')}/features")
    rows = S.writes_as_rows(table(spark, data_dir, "feature_writes"))
    store.upsert(rows)
    store.upsert(rows)
    return store.read().select(*FEATURE_COLUMNS)


def features_load(
    spark: SparkSession,
    data_dir: str,
    names=("rsi_14", "macd", "bb_width"),
    start: dt.date = dt.date(2025, 2, 1),
    end: dt.date = dt.date(2025, 3, 31),
) -> DataFrame:
    """Chosen stored features for a date range, wide, one row per symbol and time."""
    return S.load_features(latest_features(spark, data_dir), names, start, end)


def indicators_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every computed indicator into the stored feature table.

    Starts from the stored writes; indicator values carry the job's run time, so
    they replace the values written before and nulls leave them. The job is run
    twice to show it changes nothing.
    """
    ship_code(spark)
    store = S.feature_table(spark, f"{run_folder(spark, 'indicators')}/features")
    store.upsert(S.writes_as_rows(table(spark, data_dir, "feature_writes")))
    indicators = FE.all_indicators(hourly_bars(spark, data_dir))
    rows = S.wide_to_long(indicators, FE.FEATURE_COLUMNS, F.current_timestamp()).checkpoint(eager=True)
    store.upsert(rows)
    store.upsert(rows)
    return store.read().select("symbol", "ts", "feature_name", "feature_value", "source")


def retention(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, days_to_keep: int = 90
) -> DataFrame:
    """Drop stored bars and features older than the retention window.

    Builds the stored tables in a new folder, counts and removes expired rows,
    and reports the counts in one row.
    """
    folder = run_folder(spark, "retention")
    cutoff = as_of - dt.timedelta(days=days_to_keep)
    bars = S.bar_table(spark, f"{folder}/bars", order=("batch_id",))
    bars.upsert(current(spark, data_dir))
    features = S.feature_table(spark, f"{folder}/features")
    features.upsert(S.writes_as_rows(table(spark, data_dir, "feature_writes")))
    expired = F.col("ts") < utc_lit(cutoff)
    counts = {}
    for name, t in (("bars", bars), ("features", features)):
        row = t.read().agg(F.count_if(expired).alias("dropped"), F.count_if(~expired).alias("kept")).first()
        counts[name] = (row["dropped"], row["kept"])
        t.rewrite(~expired)
    schema = T.StructType(
        [
            T.StructField("cutoff", T.TimestampType()),
            T.StructField("bars_dropped", T.LongType()),
            T.StructField("features_dropped", T.LongType()),
            T.StructField("total_dropped", T.LongType()),
            T.StructField("bars_kept", T.LongType()),
            T.StructField("features_kept", T.LongType()),
        ]
    )
    (bd, bk), (fd, fk) = counts["bars"], counts["features"]
    return spark.createDataFrame([(cutoff, bd, fd, bd + fd, bk, fk)], schema)


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of stored bars, features and metadata, and distinct symbols."""
    bars = current(spark, data_dir)
    feats = latest_features(spark, data_dir)
    meta = Q.series_metadata(bars)
    none = F.lit(None).cast("long")
    parts = [
        bars.agg(
            F.count(F.lit(1)).alias("bar_rows"), none.alias("feature_rows"), none.alias("metadata_rows"),
            F.count_distinct("symbol").alias("bar_symbols"), none.alias("feature_symbols"), none.alias("feature_names"),
        ),
        feats.agg(
            none.alias("bar_rows"), F.count(F.lit(1)).alias("feature_rows"), none.alias("metadata_rows"),
            none.alias("bar_symbols"), F.count_distinct("symbol").alias("feature_symbols"),
            F.count_distinct("feature_name").alias("feature_names"),
        ),
        meta.agg(
            none.alias("bar_rows"), none.alias("feature_rows"), F.count(F.lit(1)).alias("metadata_rows"),
            none.alias("bar_symbols"), none.alias("feature_symbols"), none.alias("feature_names"),
        ),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    cols = ["bar_rows", "feature_rows", "metadata_rows", "bar_symbols", "feature_symbols", "feature_names"]
    return union.agg(*[F.max(c).alias(c) for c in cols])
