"""The time ranges that stored bar series lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds between the bars of an interval, which start at whole multiples of it.
STEPS = {"1h": 3600, "1d": 86400}
#: Bar times that are searched together.
SPAN = 50_000
SERIES = ("symbol", "bar_interval")


def missing_ranges(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per unbroken run of bar times that ``stored`` lacks, within the time that ``delivered`` covers.

    Both have ``symbol``, ``bar_interval`` and ``ts``; repeated rows count
    once, and intervals other than hours and days are left out. Expected times
    are never listed: a range is what lies between a stored bar and the one
    before it. ``delivered_bars`` counts the times of a range that were
    delivered. Long series are searched in stretches side by side.
    """
    step = F.lit(None).cast("long")
    for name, seconds in STEPS.items():
        step = F.when(F.col("bar_interval") == name, F.lit(seconds)).otherwise(step)
    micros = 1_000_000 * F.col("step")
    timed = lambda rows: rows.select(*SERIES, F.unix_micros("ts").alias("at"), step.alias("step")).where("step is not null")
    bounds = timed(delivered).groupBy(*SERIES, "step").agg(F.ceil(F.min("at") / F.first(micros)).alias("first"), F.floor(F.max("at") / F.first(micros)).alias("last"))
    on_grid = lambda rows, held: timed(rows).where(F.col("at") % micros == 0).select(*SERIES, F.floor(F.col("at") / micros).alias("n"), F.lit(held).alias("held"))
    end = bounds.select(*SERIES, (F.col("last") + 1).alias("n"), F.lit(True).alias("held"))
    times = on_grid(stored, True).unionByName(on_grid(delivered, False)).unionByName(end).groupBy(*SERIES, "n").agg(F.max("held").alias("held"))

    times = times.withColumn("span", F.floor(F.col("n") / SPAN))
    latest = F.max(F.when(F.col("held"), F.col("n")))
    ahead = Window.partitionBy(*SERIES).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = times.groupBy(*SERIES, "span").agg(latest.alias("_held")).select(*SERIES, "span", F.max("_held").over(ahead).alias("earlier"))
    before = Window.partitionBy(*SERIES, "span").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    # the last stored time before each time names the range that it lies in or ends
    ranged = times.withColumn("after", latest.over(before)).join(spans, [*SERIES, "span"]).join(bounds, list(SERIES))
    ranged = ranged.withColumn("after", F.coalesce("after", "earlier", F.col("first") - 1))
    found = ranged.groupBy(*SERIES, "step", "after").agg(F.max(F.when(F.col("held"), F.col("n"))).alias("until"), F.count_if(~F.col("held")).alias("delivered_bars"))
    at = lambda n: F.timestamp_seconds(n * F.col("step"))
    return found.where("until - after > 1").select(
        *SERIES, at(F.col("after") + 1).alias("from_ts"), at(F.col("until") - 1).alias("to_ts"), (F.col("until") - F.col("after") - 1).alias("missing_bars"), "delivered_bars"
    )
