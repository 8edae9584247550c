"""Indicators of stored series brought up to date from the first changed bar on.

Some indicators depend on all bars before them, so a changed bar changes every
later row of its series. For each series and day, the table of saved states
keeps what those indicators carried over at the day's last bar. A refresh
starts from the latest state that lies far enough before the change to fill
all windows as well, and recomputes only what follows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.columns import nan_to_null
from candlewick.operators import features as FE
from candlewick.operators.periods import scan_block
from candlewick.operators.recurrences import EMA_PERIODS, RSI_PERIODS, rsi_divergence
from candlewick.session import ship_code
from candlewick.sources.stored import StoredTable

#: Rows that a bar's windows reach back at most.
LOOK_BACK = 200
ATR_ROWS, SIGNAL_ROWS = 14, 9
#: Indicators that follow from what a series carries over.
CARRIED = (*(f"ema_{n}" for n in EMA_PERIODS), "macd", "macd_signal", "macd_histogram", *(f"rsi_{n}" for n in RSI_PERIODS), "atr", "obv")
#: What a series carries over from its last bar; ``rows`` counts its bars so far.
STATE = (
    "rows", "last_close", "obv", "atr", "signal", "signals_seen",
    *(f"ema_{n}" for n in EMA_PERIODS), *(f"{side}_{n}" for n in RSI_PERIODS for side in ("gain", "loss")),
)


def state_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, ("symbol", "date"), ("refresh",))


def _from(steps: np.ndarray, decay: float, before: float) -> np.ndarray:
    """The state after each row, from a known one on."""
    local, weight = scan_block(steps, decay)
    return local + weight * before


def _carried(steps: np.ndarray, decay: float, before: float, first: float = np.nan) -> np.ndarray:
    """The state after each row; without one from before, it is ``first`` ahead of the first step and unknown until then."""
    local, weight = scan_block(steps, decay)
    if np.isnan(before):
        return np.where(np.cumsum(~np.isnan(steps)) > 0, local + weight * first, np.nan)
    return local + weight * before


def _first(values: np.ndarray) -> float:
    known = values[~np.isnan(values)]
    return known[0] if len(known) else np.nan


def _continued(bars: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
    """The indicators of one series' bars that carry a state, and that state after each bar, from the saved one on."""
    bars = bars.sort_values("ts", ignore_index=True)
    before = dict.fromkeys(STATE, np.nan) | {"rows": 0, "obv": 0.0, "signals_seen": 0} | {f"{side}_{n}": 0.0 for n in RSI_PERIODS for side in ("gain", "loss")}
    if len(states):
        before |= {c: states[c].iloc[0] for c in STATE}
    high, low, close, volume = (bars[c].to_numpy(float, na_value=np.nan) for c in ("high", "low", "close", "volume"))
    last = np.append(before["last_close"], close[:-1])
    row = before["rows"] + 1 + np.arange(len(bars))
    state, found = {"rows": row, "last_close": close}, {}

    for n in EMA_PERIODS:
        a = 2.0 / (n + 1)
        state[f"ema_{n}"] = _carried(a * close, 1.0 - a, before[f"ema_{n}"], _first(close))
        found[f"ema_{n}"] = np.where((row >= n) & ~np.isnan(close), state[f"ema_{n}"], np.nan)
    line, a = found["ema_12"] - found["ema_26"], 2.0 / (SIGNAL_ROWS + 1)
    state["signal"] = _carried(a * line, 1.0 - a, before["signal"], _first(line))
    state["signals_seen"] = before["signals_seen"] + np.cumsum(~np.isnan(line))
    shown = np.where((state["signals_seen"] >= SIGNAL_ROWS) & ~np.isnan(line), state["signal"], np.nan)
    found |= {"macd": line, "macd_signal": shown, "macd_histogram": line - shown}

    change = close - last
    with np.errstate(divide="ignore", invalid="ignore"):
        for n in RSI_PERIODS:
            gain = state[f"gain_{n}"] = _from(np.maximum(change, 0) / n, 1.0 - 1.0 / n, before[f"gain_{n}"])
            loss = state[f"loss_{n}"] = _from(np.maximum(-change, 0) / n, 1.0 - 1.0 / n, before[f"loss_{n}"])
            found[f"rsi_{n}"] = np.where(row < n, np.nan, np.where(loss == 0, 100.0, 100.0 - 100.0 / (1.0 + gain / loss)))
    found["rsi_divergence"] = rsi_divergence(close, found["rsi_14"])

    reach = pd.DataFrame([high - low, np.abs(high - last), np.abs(low - last)]).max().to_numpy()
    start = before["atr"] if len(states) else pd.Series(reach[:ATR_ROWS]).mean()
    average = _from(np.where(row > ATR_ROWS, reach / ATR_ROWS, np.nan), 1.0 - 1.0 / ATR_ROWS, start)
    state["atr"] = average
    found |= {"atr": np.where(np.isnan(reach), np.nan, np.where(row < ATR_ROWS, 0.0, average))}
    state["obv"] = before["obv"] + np.cumsum(np.nan_to_num(np.where(close < last, -volume, volume)))
    day = bars["ts"].dt.floor("D")
    ends = (day != day.shift(-1)).to_numpy()
    return bars.assign(**found, obv=state["obv"], **{f"_after_{c}": v for c, v in state.items()}, _ends_day=ends)


def refreshed(bars: DataFrame, states: StoredTable, changed: DataFrame, columns: Sequence[str] = FE.FEATURE_COLUMNS) -> DataFrame:
    """Indicator rows from each series' first changed bar on, with the states to save.

    ``bars`` are the stored bars of one interval, by ``symbol`` and ``ts``,
    partitioned by ``date``; ``changed`` has one row ``(symbol, from_ts)`` per series with changed bars.
    Only days that a series needs are read. Persist the result: callers store
    both its ``columns`` and, through :func:`to_save`, its states.
    """
    spark = changed.sparkSession
    ship_code(spark)
    need = changed.select("symbol", "from_ts", F.to_date("from_ts").alias("from_date"))
    if states.exists():
        series = Window.partitionBy("symbol")
        past = states.read().join(need, "symbol").where("date < from_date").withColumn("_until", F.max("rows").over(series))
        first_day = past.groupBy("symbol").agg(F.min("date").alias("first_date"))
        usable = past.where(F.col("rows") <= F.col("_until") - LOOK_BACK).groupBy("symbol").agg(F.max_by(F.struct("date", *STATE), "date").alias("s"))
        need = need.join(first_day, "symbol", "left").join(usable, "symbol", "left")
    else:
        need = need.withColumn("first_date", F.lit(None).cast("date")).withColumn("s", F.lit(None).cast(f"struct<date: date, {', '.join(f'{c}: double' for c in STATE)}>"))
    start = F.coalesce(F.date_add("s.date", 1), F.least("first_date", "from_date"))
    need = need.select("symbol", "from_ts", start.alias("start_date"), "s").checkpoint()
    earliest = need.agg(F.min("start_date")).first()[0]
    from_days = bars.where(F.col("date") >= F.lit(earliest)).join(need.select("symbol", "from_ts", "start_date"), "symbol")
    windows = FE.window_indicators(from_days.where(F.to_date("ts") >= F.col("start_date")))
    windows = windows.select("symbol", "ts", *FE.BAR_VALUES, *(c for c in columns if c in windows.columns and c != "obv"))
    given = need.where("s is not null").select("symbol", "s.*").select("symbol", *(F.col(c).cast("double").alias(c) for c in STATE))
    added = [*(T.StructField(c, T.DoubleType()) for c in CARRIED), T.StructField("rsi_divergence", T.IntegerType())]
    added += [*(T.StructField(f"_after_{c}", T.DoubleType()) for c in STATE), T.StructField("_ends_day", T.BooleanType())]
    schema = T.StructType([*windows.schema.fields, *added])
    follow = lambda bars, states: _continued(bars, states)[schema.names] if len(bars) else pd.DataFrame(columns=schema.names)
    rows = windows.groupBy("symbol").cogroup(given.groupBy("symbol")).applyInPandas(follow, schema)
    # nulls pass through pandas as NaN
    clean = rows.select(*(nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else f.name for f in schema))
    new = FE.with_states_read(clean).join(need.select("symbol", "from_ts"), "symbol").where("ts >= from_ts")
    return new.select("symbol", "ts", *(c for c in FE.BAR_VALUES if c not in columns), *columns, "_ends_day", *(f"_after_{c}" for c in STATE))


def to_save(rows: DataFrame, number: int) -> DataFrame:
    """The states at the end of each refreshed day, as rows of the state table; ``number`` grows with every refresh."""
    return rows.where("_ends_day").select("symbol", F.to_date("ts").alias("date"), *(F.col(f"_after_{c}").alias(c) for c in STATE), F.lit(number).alias("refresh"))
