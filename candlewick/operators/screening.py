"""Misprinted prices in a trade feed, found by comparing each trade with its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Trades of a symbol are compared in blocks of about half this many, so a busy symbol uses many tasks.
BLOCK = 1 << 17


def with_reference_prices(trades: DataFrame, reach: int = 10, block: int = BLOCK) -> DataFrame:
    """Add ``reference_price``, the median of the nearest valid prices, and ``bad_print``.

    Up to ``reach`` valid trades of the symbol on each side count, the trade
    itself doesn't. A price is valid if it is a number above 0. A bad print has
    no valid price, or one over twice or under half of its reference price.
    """
    valid = F.coalesce((F.col("price") > 0) & ~F.isnan("price"), F.lit(False))
    timed = trades.withColumn("_valid", valid).withColumn("_hour", F.date_trunc("hour", "ts"))
    # number the valid trades of each symbol: within hours, then by the hours' totals
    hours = timed.groupBy(F.col("symbol").alias("_of"), F.col("_hour").alias("_at")).agg(F.count_if("_valid").alias("_n"))
    before = Window.partitionBy("_of").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = hours.select("_of", "_at", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    in_hour = Window.partitionBy("symbol", "_hour").orderBy("ts", "tick_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = timed.withColumn("_seen", F.count_if("_valid").over(in_hour))
    joined = counted.join(starts, F.col("symbol").eqNullSafe(F.col("_of")) & F.col("_hour").eqNullSafe(F.col("_at")))
    # valid trades stand at even places, others right after the valid one before them
    place = 2 * (F.col("_start") + F.col("_seen")) + F.when(F.col("_valid"), 0).otherwise(1)
    placed = joined.withColumn("_place", place.cast("long"))
    block_of = lambda at: F.floor(at / block)
    own, far = block_of(F.col("_place")), 2 * reach
    copies = F.when(F.col("_valid"), F.sequence(block_of(F.col("_place") - far), block_of(F.col("_place") + far))).otherwise(F.array(own))
    dealt = placed.withColumn("_own", own).withColumn("_block", F.explode(copies))
    around = Window.partitionBy("symbol", "_block").orderBy("_place")
    price = F.when(F.col("_valid"), F.col("price"))
    near = F.array_sort(F.concat(F.collect_list(price).over(around.rangeBetween(-far, -1)), F.collect_list(price).over(around.rangeBetween(1, far))))
    middle = lambda shift: F.get("_near", F.floor((F.size("_near") - shift) / 2).cast("int"))
    reference = F.when(F.size("_near") > 0, (middle(1) + middle(0)) / 2)
    compared = dealt.withColumn("_near", near).where(F.col("_block") == F.col("_own")).withColumn("reference_price", reference)
    off = (F.col("price") > 2 * F.col("reference_price")) | (F.col("price") < F.col("reference_price") / 2)
    return compared.select(*trades.columns, "reference_price", (~F.col("_valid") | F.coalesce(off, F.lit(False))).alias("bad_print"))
