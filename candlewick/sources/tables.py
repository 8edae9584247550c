"""Schemas of the raw market tables and a reader that applies them.

Reading with an explicit schema keeps jobs independent of footer inference and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TICKS = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.DoubleType()),
        T.StructField("side", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

BAR_DELIVERIES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_in_file", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_interval", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FEATURE_WRITES = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("feature_name", T.StringType()),
        T.StructField("feature_value", T.DoubleType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

FIT_RESULTS = T.StructType(
    [
        T.StructField("result_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("hyperparameters", T.MapType(T.StringType(), T.StringType())),
        T.StructField("training_data_info", T.MapType(T.StringType(), T.StringType())),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("file_size_mb", T.DoubleType()),
    ]
)

STRATEGY_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("strategy", T.StringType()),
        T.StructField("stop_loss", T.DoubleType()),
        T.StructField("take_profit", T.DoubleType()),
        T.StructField("pattern_threshold", T.DoubleType()),
        T.StructField("pattern_weight", T.DoubleType()),
        T.StructField("regime_weight", T.DoubleType()),
        T.StructField("cluster_weight", T.DoubleType()),
        T.StructField("regime_bull", T.StringType()),
        T.StructField("regime_bear", T.StringType()),
        T.StructField("cluster_buy", T.IntegerType()),
        T.StructField("cluster_sell", T.IntegerType()),
        T.StructField("exit_shorts", T.BooleanType()),
        T.StructField("initial_capital", T.DoubleType()),
        T.StructField("periods_per_year", T.IntegerType()),
    ]
)

TRADE_SIGNALS = T.StructType(
    [
        T.StructField("signal_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("signal", T.IntegerType()),
        T.StructField("source", T.StringType()),
    ]
)

ASSETS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("pair", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("quote", T.StringType()),
        T.StructField("listed", T.BooleanType()),
        T.StructField("listed_since", T.DateType()),
    ]
)

SCHEMAS = {
    "ticks": TICKS,
    "bar_deliveries": BAR_DELIVERIES,
    "feature_writes": FEATURE_WRITES,
    "fit_results": FIT_RESULTS,
    "strategy_runs": STRATEGY_RUNS,
    "trade_signals": TRADE_SIGNALS,
    "assets": ASSETS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
