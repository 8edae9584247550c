"""Earlier price windows whose shape is most like a given one.

A window's shape is its closes less their mean, over their deviation, so level
and scale don't matter. Distances come from sliding dot products: a block of
windows times a block of queries. Each task keeps the nearest few per query
and emits only those, never pairs; the nearest of all tasks are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.periods import BLOCK, in_blocks, numbered
from candlewick.session import ensure_checkpoint_dir, ship_code

#: Queries in a block, and windows that are compared with them at once.
QUERIES, AT_ONCE = 512, 4096
#: Distances that differ by less than this are ties.
SAME = 1e-9
FOUND = "symbol string, match_symbol string, start long, end long, distance double, next_return double"


def shapes(windows: np.ndarray) -> np.ndarray:
    """Rows of closes with mean 0 and population deviation 1; zeros where all are equal."""
    centred = windows - windows.mean(axis=1, keepdims=True)
    spread = np.sqrt((centred**2).mean(axis=1, keepdims=True))
    flat = windows.max(axis=1, keepdims=True) == windows.min(axis=1, keepdims=True)
    return np.where(flat, 0.0, centred / np.where(flat, 1.0, spread))


def _nearest(batches: Iterator[pd.DataFrame], length: int, ahead: int, count: int) -> Iterator[pd.DataFrame]:
    """The nearest windows per query of all that a task sees."""
    best: dict[str, list[tuple]] = {}
    for symbol, at, closes, names, starts, asked in (row for batch in batches for row in batch.itertuples(index=False, name=None)):
        at, closes = np.asarray(at, np.int64), np.asarray(closes, float)
        if len(closes) < length + ahead:
            continue
        names, starts = np.asarray(names), np.asarray(starts, np.int64)
        queries = shapes(np.array([list(q) for q in asked], float))
        windows = np.lib.stride_tricks.sliding_window_view(closes, length)[:-ahead]
        later, known = closes[length - 1 + ahead :], at[length - 1 + ahead :]
        whole = np.flatnonzero(~np.isnan(windows).any(axis=1) & ~np.isnan(later))
        for some in np.array_split(whole, -(-len(whole) // AT_ONCE) or 1):
            if not len(some):
                continue
            own = shapes(windows[some])
            apart = (own**2).sum(axis=1)[:, None] + (queries**2).sum(axis=1)[None, :] - 2 * own @ queries.T
            apart[known[some][:, None] >= starts[None, :]] = np.inf
            limit = np.partition(apart, min(count, len(some)) - 1, axis=0)[min(count, len(some)) - 1]
            # rounding moves the products a little, so all that may be among the nearest are measured directly
            for i, q in zip(*np.nonzero((apart <= limit + 1e-7) & np.isfinite(apart))):
                w = some[i]
                distance = float(np.sqrt(((own[i] - queries[q]) ** 2).sum()))
                end = w + length - 1
                gain = later[w] / closes[end] - 1 if closes[end] else None
                best.setdefault(names[q], []).append((round(distance / SAME), symbol, at[end], at[w], distance, gain))
            for name in names:
                if len(best.get(name, ())) > count:
                    best[name] = sorted(best[name], key=lambda m: m[:3])[:count]
    rows = [(name, m[1], m[3], m[2], m[4], m[5]) for name, found in best.items() for m in found]
    if rows:
        yield pd.DataFrame(rows, columns=["symbol", "match_symbol", "start", "end", "distance", "next_return"])


def similar_windows(bars: DataFrame, length: int = 20, ahead: int = 20, count: int = 5, block: int = BLOCK) -> DataFrame:
    """For each symbol's newest window of ``length`` closes, the ``count`` most similar earlier ones of any symbol.

    ``bars`` has ``symbol``, ``ts`` and ``close``, one row per bar. Windows
    with a missing close don't count. A match must be followed by ``ahead``
    bars that end, with a close, before the newest window starts;
    ``next_return`` is what the price did over them. Ties go by symbol, then time.
    """
    spark = bars.sparkSession
    ensure_checkpoint_dir(spark)
    ship_code(spark)
    rows = in_blocks(numbered(bars.select("symbol", "ts", F.col("close").cast("double").alias("close"))), length + ahead - 1, block).checkpoint()
    w = Window.partitionBy("symbol", "block").orderBy("row").rowsBetween(1 - length, 0)
    whole = rows.select("symbol", "row", "own", (F.count("close").over(w) == length).alias("whole")).where("own and whole")
    last = whole.groupBy("symbol").agg(F.max("row").alias("last"))
    newest = rows.where("own").join(last, "symbol").where(F.col("row").between(F.col("last") - length + 1, F.col("last")))
    micros = F.unix_micros("ts")
    asked = newest.groupBy("symbol").agg(F.min(micros).alias("start"), F.array_sort(F.collect_list(F.struct("row", "close")))["close"].alias("closes"))
    numbers = asked.withColumn("query_block", F.floor((F.row_number().over(Window.orderBy("symbol")) - 1) / QUERIES))
    queries = numbers.groupBy("query_block").agg(F.collect_list(F.struct("symbol", "start", "closes")).alias("q")).checkpoint()
    blocks = rows.groupBy("symbol", "block").agg(F.array_sort(F.collect_list(F.struct("row", micros.alias("at"), F.coalesce("close", F.lit(float("nan"))).alias("close")))).alias("bars"))
    dealt = blocks.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(max(0, queries.count() - 1))).cast("array<bigint>")))
    met = dealt.join(queries, "query_block").select(
        F.col("symbol"), F.col("bars.at").alias("at"), F.col("bars.close").alias("closes"), F.col("q.symbol").alias("names"), F.col("q.start").alias("starts"), F.col("q.closes").alias("asked")
    )
    found = met.mapInPandas(lambda batches: _nearest(batches, length, ahead, count), FOUND)
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.round(F.col("distance") / SAME), "match_symbol", "end"))
    at = lambda c: F.timestamp_micros(c).alias(f"match_{c}_ts")
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("symbol", "rank", "match_symbol", at("start"), at("end"), "distance", "next_return")
