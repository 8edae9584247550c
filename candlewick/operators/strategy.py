"""Strategy evaluation over many runs and symbols at once.

A series is one ``(run_id, symbol)``: a symbol's hourly bars with a signal per
bar (1 long, -1 short, 0 flat) and the run's parameters. Trades are cut by one
grouped pandas pass per series, because each entry depends on the previous
exit; equity, drawdown and metrics are then plain window and aggregate
expressions over the trade and bar tables.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.columns import div
from candlewick.session import ship_code

SERIES = ("run_id", "symbol")
RUN_PARAMETERS = ("stop_loss", "take_profit", "exit_shorts", "initial_capital", "periods_per_year")

TRADES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_no", T.IntegerType()),
        T.StructField("entry_ts", T.TimestampType()),
        T.StructField("exit_ts", T.TimestampType()),
        T.StructField("entry_price", T.DoubleType()),
        T.StructField("exit_price", T.DoubleType()),
        T.StructField("position", T.StringType()),
        T.StructField("profit_pct", T.DoubleType()),
        T.StructField("profit_abs", T.DoubleType()),
        T.StructField("forced", T.BooleanType()),
    ]
)
TRADE_COLUMNS = tuple(f.name for f in TRADES_SCHEMA.fields if f.name != "forced")


def threshold_signal(score: Column, upper: Column | float, lower: Column | float, inclusive: bool) -> Column:
    """1 above the upper threshold, -1 below the lower one, else 0."""
    up = score >= upper if inclusive else score > upper
    down = score <= lower if inclusive else score < lower
    return F.when(up, 1).when(down, -1).otherwise(0)


def cut_trades_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    """Cut one series into non-overlapping trades, filled at the close.

    Per bar: an open long exits at its stop-loss or take-profit; an open short
    exits at its mirrored levels only when ``exit_shorts`` is set; then, if
    flat, a signal of 1 opens a long and -1 a short. A position still open
    after the last bar exits at the last close (``forced``).
    """
    pdf = pdf.sort_values("ts", kind="stable")
    ts = pdf["ts"].to_numpy()
    close = pdf["close"].to_numpy(dtype=float)
    signal = pdf["signal"].to_numpy(dtype=float)
    first = pdf.iloc[0]
    sl, tp = float(first["stop_loss"]), float(first["take_profit"])
    exit_shorts = bool(first["exit_shorts"])
    rows = []
    pos = 0
    entry_i = -1
    entry = 0.0
    for i in range(len(close)):
        c = close[i]
        if pos == 1 and (c <= entry * (1 - sl) or c >= entry * (1 + tp)):
            rows.append((entry_i, i, pos, False))
            pos = 0
        elif pos == -1 and exit_shorts and (c >= entry * (1 + sl) or c <= entry * (1 - tp)):
            rows.append((entry_i, i, pos, False))
            pos = 0
        if pos == 0 and signal[i] != 0:
            pos = 1 if signal[i] > 0 else -1
            entry_i, entry = i, c
    if pos != 0:
        rows.append((entry_i, len(close) - 1, pos, True))
    out = []
    for n, (e, x, p, forced) in enumerate(rows, start=1):
        pct = (close[x] - close[e]) / close[e] if p == 1 else (close[e] - close[x]) / close[e]
        out.append(
            (
                first["run_id"],
                first["symbol"],
                n,
                ts[e],
                ts[x],
                close[e],
                close[x],
                "LONG" if p == 1 else "SHORT",
                pct,
                close[e] * pct,
                forced,
            )
        )
    return pd.DataFrame(out, columns=TRADES_SCHEMA.names)


def cut_trades(series: DataFrame) -> DataFrame:
    """Trades of every series.

    ``series`` has ``run_id, symbol, ts, close, signal`` and the run's
    ``stop_loss, take_profit, exit_shorts``; rows with a null close are skipped.
    Only these narrow columns cross to Python.
    """
    narrow = series.filter(F.col("close").isNotNull()).select(
        "run_id",
        "symbol",
        "ts",
        "close",
        F.coalesce(F.col("signal"), F.lit(0)).alias("signal"),
        "stop_loss",
        "take_profit",
        "exit_shorts",
    )
    ship_code(series.sparkSession)
    return narrow.groupBy(*SERIES).applyInPandas(cut_trades_frame, TRADES_SCHEMA)


def position_log(trades: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per entry with its action, price and the capital at that moment.

    Capital compounds the run's initial capital by every earlier trade.
    """
    w = Window.partitionBy(*SERIES).orderBy("trade_no").rowsBetween(Window.unboundedPreceding, -1)
    growth = F.coalesce(F.product(1 + F.col("profit_pct")).over(w), F.lit(1.0))
    return trades.join(runs.select("run_id", "initial_capital"), "run_id").select(
        "run_id",
        "symbol",
        F.col("entry_ts").alias("ts"),
        F.when(F.col("position") == "LONG", "BUY").otherwise("SELL").alias("action"),
        F.col("entry_price").alias("price"),
        (F.col("initial_capital") * growth).alias("capital"),
    )


def equity_curve(series: DataFrame, trades: DataFrame, runs: DataFrame) -> DataFrame:
    """Account value on every bar, marking the open position to the close.

    Trades attach to bars by their exit and entry times (equi-joins on the
    series key and ts); a running product gives the capital and a running
    ``last`` the open position. On a bar, an exit applies before an entry.
    """
    bars = series.filter(F.col("close").isNotNull()).select(*SERIES, "ts", "close")
    exits = trades.filter(~F.col("forced")).select(
        *SERIES, F.col("exit_ts").alias("ts"), (1 + F.col("profit_pct")).alias("_growth")
    )
    entries = trades.select(
        *SERIES,
        F.col("entry_ts").alias("ts"),
        F.struct(
            F.when(F.col("position") == "LONG", 1).otherwise(-1).alias("side"),
            F.col("entry_price").alias("price"),
        ).alias("_entry"),
    )
    key = [*SERIES, "ts"]
    df = (
        bars.join(exits, key, "left")
        .join(entries, key, "left")
        .join(runs.select("run_id", "initial_capital"), "run_id")
    )
    w = Window.partitionBy(*SERIES).orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flat = F.struct(F.lit(0).alias("side"), F.lit(None).cast("double").alias("price"))
    state_event = F.when(F.col("_entry").isNotNull(), F.col("_entry")).when(F.col("_growth").isNotNull(), flat)
    df = df.withColumn("_k", F.col("initial_capital") * F.coalesce(F.product("_growth").over(w), F.lit(1.0)))
    df = df.withColumn("_state", F.last(state_event, ignorenulls=True).over(w))
    side = F.coalesce(F.col("_state.side"), F.lit(0))
    entry = F.col("_state.price")
    value = (
        F.when(side == 1, F.col("_k") * F.col("close") / entry)
        .when(side == -1, F.col("_k") * (2 - F.col("close") / entry))
        .otherwise(F.col("_k"))
    )
    return df.select(*SERIES, "ts", value.alias("value"), F.col("close").alias("price"))


def with_drawdown(equity: DataFrame) -> DataFrame:
    """``equity`` with ``cumulative``, ``running_max`` and ``drawdown`` columns added.

    Cumulative value is relative to the first bar; the first bar has none, so
    the running peak starts at bar 2.
    """
    w = Window.partitionBy(*SERIES).orderBy("ts")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.first("value").over(running)
    df = equity.withColumn("_rn", F.row_number().over(w)).withColumn(
        "cumulative", F.when(F.col("_rn") > 1, div(F.col("value"), first))
    )
    df = df.withColumn("running_max", F.max("cumulative").over(running))
    return df.withColumn("drawdown", div(F.col("cumulative"), F.col("running_max")) - 1).drop("_rn")


def drawdown(equity: DataFrame) -> DataFrame:
    """Drawdown of each equity curve from its running peak."""
    return with_drawdown(equity).select(*SERIES, "ts", "cumulative", "running_max", "drawdown")


def return_metrics(equity: DataFrame, trades: DataFrame, runs: DataFrame) -> DataFrame:
    """Per series: final capital, returns, volatility, Sharpe ratio, drawdown, buy-and-hold."""
    w = Window.partitionBy(*SERIES).orderBy("ts")
    df = with_drawdown(equity).withColumn("_r", div(F.col("value"), F.lag("value").over(w)) - 1)
    per_series = df.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("bars"),
        F.stddev_samp("_r").alias("_sd"),
        F.count("_r").alias("_nr"),
        F.min("drawdown").alias("max_drawdown"),
        F.min_by("price", "ts").alias("_first_close"),
        F.max_by("price", "ts").alias("_last_close"),
    )
    growth = trades.groupBy(*SERIES).agg(F.product(1 + F.col("profit_pct")).alias("_growth"))
    m = per_series.join(growth, list(SERIES), "left").join(
        runs.select("run_id", "initial_capital", "periods_per_year"), "run_id"
    )
    p = F.col("periods_per_year").cast("double")
    final = F.col("initial_capital") * F.coalesce(F.col("_growth"), F.lit(1.0))
    m = m.withColumn("final_capital", final).withColumn(
        "total_return", F.col("final_capital") / F.col("initial_capital") - 1
    )
    m = m.withColumn("annualized_return", F.col("total_return") * p / F.col("bars")).withColumn(
        "volatility", F.when(F.col("_nr") >= 2, F.col("_sd") * F.sqrt(p))
    )
    sharpe = F.when(F.col("volatility") > 0, F.col("annualized_return") / F.col("volatility")).otherwise(0.0)
    buy_hold = div(F.col("_last_close"), F.col("_first_close")) - 1
    return m.select(
        *SERIES,
        "bars",
        "final_capital",
        "total_return",
        "annualized_return",
        "volatility",
        sharpe.alias("sharpe_ratio"),
        "max_drawdown",
        buy_hold.alias("buy_hold_return"),
        (F.col("total_return") - buy_hold).alias("excess_return"),
    )


def walk_forward(series: DataFrame, test_share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Trade every run on a symbol's earlier bars and, from scratch, on its later ones.

    ``series`` has one signal per run, symbol and bar. Returns the bounds of
    each symbol's parts, and per run and symbol the return and number of trades
    in each part. Symbols with a single bar are left out.
    """
    priced = series.where("close is not null")
    w = Window.partitionBy(*SERIES)
    bars = F.count("*").over(w)
    learned = F.floor(bars * F.lit(str(1 - test_share)).cast("decimal(9,8)"))
    later = F.row_number().over(w.orderBy("ts")) > learned
    parts = priced.withColumn("later", later).withColumn("bars", bars).where("bars >= 2").drop("bars")
    tested = F.when(F.col("later"), F.col("ts"))
    bounds = parts.groupBy("symbol").agg(F.min(tested).alias("split_ts"), F.min_by("close", tested).alias("first_close"), F.max_by("close", tested).alias("last_close"))
    results = parts.select(*SERIES).distinct()
    for name, part in (("train", ~F.col("later")), ("test", F.col("later"))):
        trades = cut_trades(parts.where(part).drop("later"))
        earned = trades.groupBy(*SERIES).agg((F.product(1 + F.col("profit_pct")) - 1).alias(f"{name}_return"), F.count("*").alias(f"{name}_trades"))
        results = results.join(earned, list(SERIES), "left").fillna(0, [f"{name}_return", f"{name}_trades"])
    return bounds, results


def chosen_runs(bounds: DataFrame, results: DataFrame, same: float = 1e-9) -> DataFrame:
    """Per symbol the run with the best return on earlier bars, and what it did on the later ones.

    Of runs whose returns differ by no more than ``same`` the smallest ``run_id`` wins.
    """
    best = results.groupBy("symbol").agg(F.max("train_return").alias("_best"), F.count("*").alias("candidates"))
    near = results.join(best, "symbol").where(F.col("train_return") >= F.col("_best") - same)
    won = near.groupBy("symbol").agg(F.min_by(F.struct(*results.columns, "candidates"), "run_id").alias("w")).select("w.*")
    held = div("last_close", "first_close") - 1
    return won.join(bounds, "symbol").select("symbol", "split_ts", "candidates", "run_id", "train_return", "test_return", "test_trades", held.alias("test_buy_hold"))


def portfolio_curve(equity: DataFrame, runs: DataFrame) -> DataFrame:
    """The value of each run's equally funded symbols together, at every time that one of them has.

    A symbol keeps its last value until its next bar and its funding before the
    first. So the portfolio moves by the symbols' changes at each time, and
    their running sum gives its value without filling in the other symbols.
    """
    w = Window.partitionBy(*SERIES).orderBy("ts")
    funded = equity.join(runs.select("run_id", "initial_capital"), "run_id")
    changes = funded.withColumn("_change", F.col("value") - F.coalesce(F.lag("value").over(w), "initial_capital"))
    held = funded.groupBy("run_id", "initial_capital").agg(F.count_distinct("symbol").alias("symbols"))
    upto = Window.partitionBy("run_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moves = changes.groupBy("run_id", "ts").agg(F.sum("_change").alias("_change"))
    value = F.col("initial_capital") + F.sum("_change").over(upto) / F.col("symbols")
    return moves.join(held, "run_id").select("run_id", "symbols", "ts", value.alias("value"))


def portfolio_metrics(curve: DataFrame, runs: DataFrame) -> DataFrame:
    """Return and risk of each run's portfolio, by the formulas of a single series."""
    w = Window.partitionBy("run_id").orderBy("ts")
    down = with_drawdown(curve.withColumn("symbol", F.lit("all")))
    per_run = down.withColumn("_r", div(F.col("value"), F.lag("value").over(w)) - 1).groupBy("run_id", "symbols").agg(
        F.count("*").alias("times"), F.max_by("value", "ts").alias("final_value"), F.stddev_samp("_r").alias("_sd"), F.count("_r").alias("_nr"), F.min("drawdown").alias("max_drawdown")
    )
    m = per_run.join(runs.select("run_id", "initial_capital", F.col("periods_per_year").cast("double").alias("_p")), "run_id")
    m = m.withColumn("total_return", div("final_value", "initial_capital") - 1)
    m = m.withColumn("annualized_return", F.col("total_return") * F.col("_p") / F.col("times"))
    m = m.withColumn("volatility", F.when(F.col("_nr") >= 2, F.col("_sd") * F.sqrt("_p")))
    sharpe = F.when(F.col("volatility") > 0, F.col("annualized_return") / F.col("volatility")).otherwise(0.0)
    return m.select("run_id", "symbols", "times", "final_value", "total_return", "annualized_return", "volatility", sharpe.alias("sharpe_ratio"), "max_drawdown")


def trade_metrics(series_keys: DataFrame, trades: DataFrame) -> DataFrame:
    """Per series: trade count, win rate, average win and loss, profit factor.

    Series without trades report zeros; with trades and no losses the profit
    factor is infinite.
    """
    p = F.col("profit_pct")
    stats = trades.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("num_trades"),
        F.count_if(p > 0).alias("_wins"),
        F.avg(F.when(p > 0, p)).alias("_avg_win"),
        F.avg(F.when(p < 0, p)).alias("_avg_loss"),
    )
    df = series_keys.join(stats, list(SERIES), "left")
    n = F.coalesce(F.col("num_trades"), F.lit(0)).cast("long")
    avg_win = F.coalesce(F.col("_avg_win"), F.lit(0.0))
    avg_loss = F.coalesce(F.col("_avg_loss"), F.lit(0.0))
    factor = (
        F.when(n == 0, F.lit(0.0))
        .when(avg_loss == 0, F.lit(float("inf")))
        .otherwise(F.abs(avg_win / avg_loss))
    )
    return df.select(
        *SERIES,
        n.alias("num_trades"),
        F.when(n == 0, 0.0).otherwise(F.col("_wins") / n).alias("win_rate"),
        avg_win.alias("avg_win"),
        avg_loss.alias("avg_loss"),
        factor.alias("profit_factor"),
    )


def expand_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Every symbol's rows once per parameter row, carrying the parameters.

    The parameter rows are first paired with the symbols, which gives the list
    of series to evaluate; bars then join their series by symbol.
    """
    series = runs.crossJoin(rows.select("symbol").distinct())
    return rows.join(series, "symbol").select(*rows.columns, *runs.columns)
