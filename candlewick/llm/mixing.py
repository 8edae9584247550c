"""A mix of sources in target shares, dealt out in blocks of equal length.

Every source offers its records in a shuffled order, end to end and again from
the start, cut into blocks of equally many tokens. A schedule of slots says
which source gives the next block: slot i looks up the i-th van der Corput
point among the sources' cumulative shares. These points fill the interval
evenly from the first ones on, so any stretch of the mix is close to the
target shares, without drawing at random. Everything is Spark SQL.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.running import in_order, with_running
from candlewick.session import ensure_checkpoint_dir

#: Tokens in a block.
BLOCK = 1024
#: Seed of the order in which a source offers its records.
SEED = 13


class Mix(NamedTuple):
    """``records``: every record with its source's figures; ``pieces``: which part of a record comes in which slot."""

    records: DataFrame
    pieces: DataFrame


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add to sources with ``weight`` and ``source_size`` how many tokens each gives, as ``target``.

    Together they give ``share`` times all tokens, in proportion to their
    weights. A source stops at ``most`` times its own tokens and the others
    share the rest, until none is above. Ordered by the ratio of limit to
    weight, the sources that stop come first, so one pass finds the level that
    holds for the others. Weights must be positive. All sources, one short row
    each, pass through one task.
    """
    limit = F.col("source_size") * F.lit(float(most))
    whole = Window.partitionBy()
    before = whole.orderBy(limit / F.col("weight"), "source_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = sources.withColumn("level", F.when(level * F.col("weight") < limit, level))
    # levels fall after the first source that doesn't stop; there is none if all of them do
    due = F.max("level").over(whole) * F.col("weight")
    return levels.withColumn("target", F.coalesce(F.least(limit, due), limit)).drop("level")


def _points(slots: Column, bits: int) -> Column:
    """Van der Corput points as whole numbers below 2^bits: the slot number's bits in reverse."""
    return F.conv(F.reverse(F.lpad(F.bin(slots), bits, "0")), 2, 10).cast("long")


def schedule(sources: DataFrame) -> DataFrame:
    """``(slot, source_id, block)``: which block of which source comes next; every block comes once.

    ``sources`` has ``source_id`` and its number of ``blocks``. There are as
    many points as the next power of two above all blocks. Together they are
    evenly spaced, so each source meets at least as many slots as it has
    blocks; slots beyond that stay empty. Points meet their source through
    cells of the interval that few sources share.
    """
    spark = sources.sparkSession
    given = sources.where("blocks > 0")
    total, count = given.agg(F.coalesce(F.sum("blocks"), F.lit(0)), F.count("*")).first()
    bits = max(1, int(total - 1).bit_length()) if total else 1
    cell_bits = max(0, bits - int(4 * count).bit_length())
    upto = Window.partitionBy().orderBy("source_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = lambda blocks: F.ceil(blocks.cast("decimal(19,0)") * F.lit(1 << bits).cast("decimal(19,0)") / F.lit(max(1, total)).cast("decimal(19,0)")).cast("long")
    owners = given.withColumn("upto", F.sum("blocks").over(upto)).select(
        "source_id", "blocks", edge(F.col("upto") - F.col("blocks")).alias("least"), (edge(F.col("upto")) - 1).alias("last")
    )
    cells = owners.withColumn("cell", F.explode(F.sequence(F.shiftright("least", cell_bits), F.shiftright("last", cell_bits))))
    points = spark.range(1 << bits).select(F.col("id").alias("slot"), _points(F.col("id"), bits).alias("point"))
    met = points.withColumn("cell", F.shiftright("point", cell_bits)).join(cells, "cell").where("point between least and last")
    dealt = in_order(met, [F.col("source_id"), F.col("slot")], [F.col("source_id"), F.col("slot"), F.col("blocks")])
    ranked = with_running(dealt, "source_id", {"rank": F.lit(1)})
    return ranked.where("rank <= blocks").select("slot", "source_id", (F.col("rank") - 1).alias("block"))


def mix(records: DataFrame, sources: DataFrame, key: str = "doc_id", share: float = 1.5, most: float = 2.0, block: int = BLOCK) -> Mix:
    """Mix records with a ``source`` and a ``size`` in tokens by the sources' weights.

    ``sources`` has one row ``(source, source_id, weight)`` for each source, a
    null one included; ``source_id`` is a whole number. See
    :func:`source_targets` for ``share`` and ``most``.

    ``records`` of the result has one row ``(record, key, size, source_size,
    target)`` for each input row; ``pieces`` has rows ``(slot, record, start,
    length)``: tokens ``start`` to ``start + length`` of a record, in the mix
    at this slot. A source gives its target to the token and no record more
    often than ``most`` says, rounded up. Null sizes count 0; records of size 0
    have no piece. Repeated rows and keys are records of their own, other
    columns are ignored, and empty tables give empty ones. The same rows give
    the same mix, whatever their order.
    """
    ensure_checkpoint_dir(records.sparkSession)
    size = F.coalesce(F.col("size").cast("long"), F.lit(0))
    numbered = records.select(F.col(key).alias("key"), "source", size.alias("size"), F.monotonically_increasing_id().alias("number")).checkpoint()
    sums = numbered.groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("source_size"))
    known = sources.join(sums, F.col("source").eqNullSafe(F.col("of"))).select("source_id", "of", "weight", "source_size")
    whole = F.floor("target").cast("long")
    targets = source_targets(known, share, most).withColumn("blocks", F.ceil(whole / block).cast("long")).checkpoint()
    owned = numbered.join(targets, F.col("source").eqNullSafe(F.col("of")))
    kept = [F.col(c) for c in ("source_id", "key", "size", "source_size", "target")]
    # the number only tells equal rows apart, which may change places
    shuffled = [F.col("source_id"), F.xxhash64(F.lit(SEED), "key", "size"), F.col("key"), F.col("size"), F.col("number")]
    placed = with_running(in_order(owned, shuffled, kept), "source_id", {"ends": F.col("size")}).withColumnRenamed("at", "record").checkpoint()

    passes = F.explode(F.sequence(F.lit(0), F.floor((whole - 1) / F.col("source_size")))).alias("pass")
    offered = placed.where((F.col("size") > 0) & (whole > 0)).select("*", passes)
    offered = offered.withColumn("from", F.col("pass") * F.col("source_size") + F.col("ends") - F.col("size"))
    offered = offered.withColumn("to", F.least(F.col("from") + F.col("size"), whole)).where("from < to")
    cut = offered.withColumn("block", F.explode(F.sequence(F.floor(F.col("from") / block), F.floor((F.col("to") - 1) / block))))
    first, end = F.greatest("from", F.col("block") * block), F.least("to", (F.col("block") + 1) * block)
    parts = cut.select("source_id", "block", "record", (first - F.col("from")).alias("start"), (end - first).alias("length"))
    pieces = parts.join(schedule(targets), ["source_id", "block"]).select("slot", "record", "start", "length")
    return Mix(placed.select("record", F.col("key").alias(key), "size", "source_size", "target"), pieces)
