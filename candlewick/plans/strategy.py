"""Strategy evaluation jobs: signals, trades, equity and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import patterns as P
from candlewick.operators import strategy as ST
from candlewick.plans.common import hourly_bars, table
from candlewick.session import run_folder, ship_code, state_root


def signal_pattern(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Pattern strategy signal: bullish minus bearish hits against a threshold."""
    counts = P.pattern_counts(P.with_patterns(hourly_bars(spark, data_dir)))
    strength = (F.col("bullish") - F.col("bearish")).cast("int")
    return counts.select(
        "symbol",
        "ts",
        strength.alias("strength"),
        ST.threshold_signal(strength, threshold, -threshold, inclusive=True).alias("signal"),
    )


def supplied_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (run_id, symbol) of the supplied signals over that symbol's hourly bars.

    A bar's signal is the row with the largest ``signal_id`` at its time; bars
    without one get 0. Run parameters come from the parameter table.
    """
    signals = table(spark, data_dir, "trade_signals")
    latest = signals.groupBy("run_id", "symbol", "ts").agg(F.max_by("signal", "signal_id").alias("signal"))
    keys = signals.select("run_id", "symbol").distinct()
    bars = hourly_bars(spark, data_dir).filter(F.col("close").isNotNull()).select("symbol", "ts", "close")
    runs = table(spark, data_dir, "strategy_runs").select("run_id", *ST.RUN_PARAMETERS)
    return (
        keys.join(bars, "symbol")
        .join(latest, ["run_id", "symbol", "ts"], "left")
        .withColumn("signal", F.coalesce("signal", F.lit(0)))
        .join(runs, "run_id")
    )


def _trades_checkpointed(spark: SparkSession, series: DataFrame) -> DataFrame:
    """Trades written to the shared checkpoint folder, so later joins reuse them."""
    ship_code(spark)
    state_root(spark)
    return ST.cut_trades(series).checkpoint(eager=True)


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-overlapping trades of every supplied signal series."""
    ship_code(spark)
    return ST.cut_trades(supplied_series(spark, data_dir)).select(*ST.TRADE_COLUMNS)


def position_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per position entry with action, price and account capital."""
    ship_code(spark)
    t = ST.cut_trades(supplied_series(spark, data_dir))
    return ST.position_log(t, table(spark, data_dir, "strategy_runs"))


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account value on every bar of every run and symbol."""
    series = supplied_series(spark, data_dir)
    t = _trades_checkpointed(spark, series)
    return ST.equity_curve(series, t, table(spark, data_dir, "strategy_runs"))


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawdown of each equity curve from its running peak."""
    return ST.drawdown(equity_curve(spark, data_dir))


def return_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and symbol: capital, returns, volatility, Sharpe, drawdown, buy-and-hold."""
    series = supplied_series(spark, data_dir)
    t = _trades_checkpointed(spark, series)
    runs = table(spark, data_dir, "strategy_runs")
    return ST.return_metrics(ST.equity_curve(series, t, runs), t, runs)


def trade_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and symbol: trade count, win rate, average win and loss, profit factor."""
    series = supplied_series(spark, data_dir)
    t = _trades_checkpointed(spark, series)
    return ST.trade_metrics(series.select("run_id", "symbol").distinct(), t)


def portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the value of every run's equally funded portfolio over time, and report its return and risk."""
    path = f"{run_folder(spark, 'portfolios')}/values"
    runs = table(spark, data_dir, "strategy_runs")
    ST.portfolio_curve(equity_curve(spark, data_dir), runs).write.parquet(path)
    return ST.portfolio_metrics(spark.read.parquet(path), runs)


def strategy_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each symbol's best run on its earlier bars and report how it does on the later ones.

    The returns of all runs on both parts are written to a table first.
    """
    ship_code(spark)
    path = f"{run_folder(spark, 'walk_forward')}/returns"
    bounds, results = ST.walk_forward(supplied_series(spark, data_dir).checkpoint())
    results.write.parquet(path)
    strategies = table(spark, data_dir, "strategy_runs").select("run_id", "strategy")
    chosen = ST.chosen_runs(bounds, spark.read.parquet(path)).join(strategies, "run_id")
    return chosen.select("symbol", "split_ts", "candidates", "run_id", "strategy", "train_return", "test_return", "test_trades", "test_buy_hold")
