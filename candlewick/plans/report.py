"""The whole strategy evaluation job over a parameter grid.

Every parameter row is evaluated on every symbol's hourly bars: the row's
strategy builds a signal per bar, trades are cut with the row's exit rules, and
equity, return and trade metrics follow. Trades, positions, equity and metrics
are written as tables under the shared state folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import patterns as P
from candlewick.operators import regimes as R
from candlewick.operators import strategy as ST
from candlewick.plans.common import hourly_bars, table
from candlewick.plans.features import feature_set, scaled
from candlewick.operators import feature_prep as FP
from candlewick.session import run_folder, ship_code

RUN_FIELDS = (
    "run_id",
    "strategy",
    "stop_loss",
    "take_profit",
    "pattern_threshold",
    "pattern_weight",
    "regime_weight",
    "cluster_weight",
    "regime_bull",
    "regime_bear",
    "cluster_buy",
    "cluster_sell",
    "exit_shorts",
    "initial_capital",
    "periods_per_year",
)


def signal_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly bar: close, pattern strength, regime type and cluster label."""
    bars = hourly_bars(spark, data_dir)
    counts = P.pattern_counts(P.with_patterns(bars)).select(
        "symbol", "ts", (F.col("bullish") - F.col("bearish")).alias("strength")
    )
    fs = feature_set(spark, data_dir)
    regime_rows = scaled(fs, FP.REGIME_GROUPS).rows
    regime_labels = regime_rows.select("symbol", "ts", F.col("label").alias("regime"))
    types = R.summary(regime_rows.select(F.col("label").alias("regime"), "raw_ret", "raw_volatility"))
    typed = regime_labels.join(types.select("regime", "regime_type"), "regime", "left").drop("regime")
    clusters = scaled(fs).rows.select("symbol", "ts", F.col("label").alias("cluster"))
    return (
        bars.filter(F.col("close").isNotNull())
        .select("symbol", "ts", "close")
        .join(counts, ["symbol", "ts"], "left")
        .join(typed, ["symbol", "ts"], "left")
        .join(clusters, ["symbol", "ts"], "left")
    )


def run_signal() -> F.Column:
    """The signal of the row's strategy, from the bar's inputs and the row's parameters."""
    pattern = ST.threshold_signal(F.col("strength"), F.col("pattern_threshold"), -F.col("pattern_threshold"), True)
    regime = R.regime_signal(F.col("regime_type"), F.col("regime_bull"), F.col("regime_bear"))
    cluster = F.when(F.col("cluster") == F.col("cluster_buy"), 1).when(F.col("cluster") == F.col("cluster_sell"), -1).otherwise(0)
    score = (
        F.col("pattern_weight") * pattern + F.col("regime_weight") * regime + F.col("cluster_weight") * cluster
    )
    combined = ST.threshold_signal(score, F.lit(0.3), F.lit(-0.3), inclusive=False)
    return (
        F.when(F.col("strategy") == "pattern", pattern)
        .when(F.col("strategy") == "regime", regime)
        .when(F.col("strategy") == "cluster", cluster)
        .when(F.col("strategy") == "combined", combined)
        .otherwise(0)
    )


def strategy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return and trade metrics for every parameter row and symbol."""
    ship_code(spark)
    runs_df = table(spark, data_dir, "strategy_runs")
    inputs = signal_inputs(spark, data_dir).checkpoint(eager=True)
    series = ST.expand_runs(inputs, runs_df.select(*RUN_FIELDS)).withColumn("signal", run_signal())
    series = series.select("run_id", "symbol", "ts", "close", "signal", *ST.RUN_PARAMETERS, "strategy")
    folder = run_folder(spark, "strategy_report")
    trades = ST.cut_trades(series)
    trades.write.mode("overwrite").partitionBy("run_id").parquet(f"{folder}/trades")
    trades = spark.read.parquet(f"{folder}/trades")
    ST.position_log(trades, runs_df).write.mode("overwrite").partitionBy("run_id").parquet(f"{folder}/positions")
    equity = ST.equity_curve(series, trades, runs_df)
    equity.write.mode("overwrite").partitionBy("run_id").parquet(f"{folder}/equity")
    equity = spark.read.parquet(f"{folder}/equity")
    returns = ST.return_metrics(equity, trades, runs_df)
    counts = ST.trade_metrics(series.select("run_id", "symbol").distinct(), trades)
    strategies = runs_df.select("run_id", "strategy")
    metrics = returns.join(counts, ["run_id", "symbol"]).join(strategies, "run_id").select(
        "run_id",
        "symbol",
        "strategy",
        "bars",
        "final_capital",
        "total_return",
        "annualized_return",
        "volatility",
        "sharpe_ratio",
        "max_drawdown",
        "buy_hold_return",
        "excess_return",
        "num_trades",
        "win_rate",
        "avg_win",
        "avg_loss",
        "profit_factor",
    )
    metrics.write.mode("overwrite").parquet(f"{folder}/metrics")
    return spark.read.parquet(f"{folder}/metrics")
