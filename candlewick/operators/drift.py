"""How far the values of a series have moved between its earlier and its later rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import div, nan_to_null

#: Values closer than this share of their size count as equal, so rounding isn't taken for a change.
EQUAL = 1e-9


def distribution_shift(values: DataFrame, keys: tuple[str, ...] = ("symbol", "indicator"), value: str = "value", old: str = "old") -> DataFrame:
    """Compare the old and the new values of each key: one row with counts, distance and shift of the mean.

    ``old`` tells which part a row belongs to. ``distance`` is the largest gap
    between the two cumulative distributions (the Kolmogorov-Smirnov statistic),
    ``mean_shift`` the change of the mean in deviations of the old values. Null
    and NaN values count in neither part.
    """
    known = values.select(*keys, nan_to_null(value).alias("x"), F.col(old).alias("old"))
    both = Window.partitionBy(*keys)
    in_order = both.orderBy("x")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of_old, of_new = F.when(F.col("old"), F.col("x")), F.when(~F.col("old"), F.col("x"))
    following = F.lead("x").over(in_order)
    same = following - F.col("x") <= EQUAL * F.greatest(F.abs("x"), F.abs(following))
    gap = F.abs(div(F.count(of_old).over(so_far), F.count(of_old).over(both)) - div(F.count(of_new).over(so_far), F.count(of_new).over(both)))
    moved = F.max("old_x") - F.min("old_x") > EQUAL * F.greatest(F.abs(F.max("old_x")), F.abs(F.min("old_x")))
    return (
        known.select(*keys, of_old.alias("old_x"), of_new.alias("new_x"), F.when(~F.coalesce(same, F.lit(False)), gap).alias("gap"))
        .groupBy(*keys)
        .agg(
            F.count("old_x").alias("old_count"),
            F.count("new_x").alias("new_count"),
            F.max("gap").alias("distance"),
            F.when(moved, div(F.avg("new_x") - F.avg("old_x"), F.stddev_pop("old_x"))).alias("mean_shift"),
        )
    )
