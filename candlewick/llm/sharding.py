"""Shards of near equal size in key order, cut at sampled splitters."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import ensure_checkpoint_dir

#: Ranges per shard and keys drawn for each range; their product with the number of shards is what the driver holds.
RANGES, DRAWS = 16, 16
#: A range is overfull beyond this many times its due weight.
OVERFULL = 2.0


def _range_of(splitters: list[tuple], key: Column) -> Column:
    """How many splitters lie below the key."""
    if not splitters:
        return F.lit(0)
    below = F.array(*(F.struct(*(F.lit(v).alias(f"k{i}") for i, v in enumerate(s))) for s in splitters))
    return F.size(F.filter(below, lambda s: s < key))


def _cuts(draws: list[tuple], parts: int) -> set[tuple]:
    """Quantiles of the drawn keys that cut them into so many parts."""
    return {draws[len(draws) * i // parts] for i in range(1, parts)} if draws else set()


def assign_shards(records: DataFrame, order: list[str], size: str = "size", shards: int = 16) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within it), with near equal sums of ``size``.

    Records are ranked by the ``order`` columns, which must be integers (nulls
    count as the smallest) and should tell records apart; repeated records may
    take either of their places. Keys are drawn in proportion to size, their
    quantiles cut the order into ranges, and a range that turns out overfull is
    cut again by keys drawn within it, so a large group of records next to each
    other is spread as well. Running sums within the ranges then place every
    record exactly: a shard's sum misses its share by a record at most at
    either end. A record without a size counts 0; an empty table gives no rows.

    ``records`` is written to the checkpoint folder once and re-read: pass keys
    and sizes, and join the rest.
    """
    ensure_checkpoint_dir(records.sparkSession)
    least = F.lit(-(1 << 63))
    key = F.struct(*(F.coalesce(F.col(c).cast("long"), least).alias(f"k{i}") for i, c in enumerate(order)))
    own = records.select("*", key.alias("_key"), F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("_size")).checkpoint()
    total, count = own.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count("*")).first()
    if not count:
        return own.drop("_key", "_size").select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    # a task's work follows from rows as well as from bytes, so both count in a range's weight
    weight = F.col("_size") + F.lit(total / count + 1)
    due = (2 * total + count) / (shards * RANGES)

    def draw(rows: DataFrame, keys_per_due: int) -> DataFrame:
        return rows.where(F.rand(7) < weight * keys_per_due / due)

    splitters = sorted(_cuts(sorted(tuple(r[0]) for r in draw(own, DRAWS).select("_key").collect()), shards * RANGES))
    while True:
        ranged = own.withColumn("_range", _range_of(splitters, F.col("_key")))
        sums = ranged.groupBy("_range").agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"), F.sum(weight).alias("weight"))
        held = {r["_range"]: r for r in sums.collect()}
        overfull = {k: r["weight"] for k, r in held.items() if r["weight"] > OVERFULL * due}
        new: set[tuple] = set()
        if overfull:
            drawn: dict[int, list[tuple]] = {}
            for r in draw(ranged.where(F.col("_range").isin(list(overfull))), DRAWS).select("_range", "_key").collect():
                drawn.setdefault(r[0], []).append(tuple(r[1]))
            for k, keys in drawn.items():
                new |= _cuts(sorted(keys), int(overfull[k] / due) + 1)
        if new <= set(splitters):
            break
        splitters = sorted(new | set(splitters))
    at = [held[i] if i in held else None for i in range(len(splitters) + 1)]
    before = lambda name: F.element_at(F.lit(list(accumulate((r[name] if r else 0 for r in at), initial=0))), F.col("_range") + 1)
    ranks = Window.partitionBy("_range").orderBy("_key")
    ends = ranks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = before("bytes") + F.sum("_size").over(ends) - F.col("_size") / 2
    placed = ranged.select(
        *records.columns,
        F.least(F.lit(shards - 1), F.floor(middle * shards / max(total, 1))).cast("int").alias("shard"),
        (before("rows") + F.row_number().over(ranks) - 1).alias("_rank"),
    ).checkpoint()
    first = {r[0]: r[1] for r in placed.groupBy("shard").agg(F.min("_rank")).collect()}
    starts = F.element_at(F.lit([first.get(s, 0) for s in range(shards)]), F.col("shard") + 1)
    return placed.withColumn("slot", (F.col("_rank") - starts).cast("long")).drop("_rank")
