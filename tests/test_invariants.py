"""Distribution invariants: results do not depend on input order, partitioning,
other symbols being present, or bars appended later."""

import datetime as dt

from pyspark.sql import functions as F

from candlewick.operators import bars as B
from candlewick.operators import features as FE
from candlewick.operators import patterns as P
from candlewick.plans.common import table
from tests.compare import assert_frames_match


def hourly_current(spark, folder, shuffle_seed=None, partitions=None):
    deliveries = table(spark, folder, "bar_deliveries")
    if shuffle_seed is not None:
        deliveries = deliveries.orderBy(F.rand(shuffle_seed))
    if partitions is not None:
        deliveries = deliveries.repartition(partitions)
    return B.hourly(B.current_bars(deliveries))


def test_current_bars_ignore_order_and_partitioning(spark, sf_dir):
    base = hourly_current(spark, sf_dir).toPandas()
    other = hourly_current(spark, sf_dir, shuffle_seed=3, partitions=13).toPandas()
    assert_frames_match(other, base, ["symbol", "ts"], rtol=0, atol=0)


def test_indicators_ignore_partitioning_and_other_symbols(spark, sf_dir):
    bars = hourly_current(spark, sf_dir)
    full = FE.all_indicators(bars).toPandas()
    symbol = full["symbol"].value_counts().idxmax()
    alone = FE.all_indicators(bars.filter(F.col("symbol") == symbol).repartition(5)).toPandas()
    assert_frames_match(alone, full[full["symbol"] == symbol], ["symbol", "ts"], rtol=1e-12, atol=1e-12)


def test_appending_bars_keeps_earlier_values(spark, sf_dir):
    bars = hourly_current(spark, sf_dir)
    cutoff = dt.datetime(2025, 4, 1)
    earlier = bars.filter(F.col("ts") < F.lit(cutoff))
    full = FE.all_indicators(bars).filter(F.col("ts") < F.lit(cutoff)).toPandas()
    truncated = FE.all_indicators(earlier).toPandas()
    assert_frames_match(truncated, full, ["symbol", "ts"], rtol=1e-9, atol=1e-9)
    flags_full = P.with_patterns(bars).filter(F.col("ts") < F.lit(cutoff)).toPandas()
    flags_cut = P.with_patterns(earlier).toPandas()
    assert_frames_match(flags_cut, flags_full, ["symbol", "ts"], rtol=0, atol=0)
