"""Running totals within keys of any size.

A window over one key runs in one task, however many rows that key has. Here
rows are sorted into ranges over the whole cluster first: a large key spans
several ranges, each range sums its own rows, and what lies in the ranges
before is added. Only keys that span ranges need that, so the carried sums are
at most two rows for each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import ensure_checkpoint_dir


def in_order(rows: DataFrame, order: list[Column], keep: list[Column]) -> DataFrame:
    """The ``keep`` columns of all rows with their range (``part``) and place (``at``) in the given order.

    The result is checkpointed, as ranges would come out differently if they were drawn again.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.select(*keep, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).checkpoint()


def with_running(rows: DataFrame, key: str, values: dict[str, Column], xor: bool = False) -> DataFrame:
    """Add, for each named value, its total over the key's rows up to this one, and as ``NAME_all`` over the whole key.

    ``rows`` come from :func:`in_order`, sorted by ``key`` first. Totals are
    sums, or exclusive ors of longs if ``xor``. Rows with a null key count as one key.
    """
    total, plus = (F.bit_xor, lambda a, b: a.bitwiseXOR(b)) if xor else (F.sum, lambda a, b: a + b)
    whole = Window.partitionBy(key)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    nothing = F.lit(0).cast("long")
    carried = (
        rows.groupBy(F.col(key).alias("_key"), F.col("part").alias("_part"))
        .agg(*(total(v.cast("long")).alias(n) for n, v in values.items()))
        .select("*", F.col("_key").alias(key), F.col("_part").alias("part"))
        .select(
            "_key", "_part", F.count("*").over(whole).alias("_ranges"),
            *(F.coalesce(total(n).over(earlier), nothing).alias(f"_{n}_before") for n in values),
            *(total(n).over(whole).alias(f"_{n}_whole") for n in values),
        )
        .where("_ranges > 1")
    )
    own = Window.partitionBy(key, "part")
    upto = own.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = rows.join(F.broadcast(carried), F.col(key).eqNullSafe(F.col("_key")) & (F.col("part") == F.col("_part")), "left")
    return both.select(
        *rows.columns,
        *(plus(total(v.cast("long")).over(upto), F.coalesce(f"_{n}_before", nothing)).alias(n) for n, v in values.items()),
        *(F.coalesce(f"_{n}_whole", total(v.cast("long")).over(own)).alias(f"{n}_all") for n, v in values.items()),
    )
