"""Trades applied in any order and any sets must leave the signals of all trades together."""

import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewick.operators import features as FE
from candlewick.operators.bars import bars_from_trades
from candlewick.operators.refresh import refreshed
from candlewick.session import run_folder
from candlewick.sources.tables import read_table
from candlewick.streaming import signals as ST
from tests.compare import assert_frames_match


def batch_result(ticks):
    bars = bars_from_trades(ticks)
    return FE.all_indicators(bars).select("symbol", "ts", "close", *FE.SIGNAL_VIEW).toPandas()


def test_signals_follow_from_the_trades_alone(spark, sf_dir):
    ticks = read_table(spark, sf_dir, "ticks").where("symbol = 'ZQK' or crc32(symbol) % 8 = 0").cache()
    # made-up arrival: the middle first, then the end, twice, then the start, and last some trades of all times
    third = F.element_at(F.lit([3, 1, 2]), F.ntile(3).over(Window.orderBy("ts")))
    dealt = ticks.withColumn("part", F.when(F.col("tick_id") % 97 == 0, 4).otherwise(third)).cache()
    folder = run_folder(spark, "signals-test")
    for number, part in enumerate((1, 2, 2, 3, 4)):
        ST.apply_trades(spark, dealt.where(F.col("part") == part).drop("part"), folder, number)
    assert_frames_match(ST.read_tick_signals(spark, folder).toPandas(), batch_result(ticks), ("symbol", "ts"), atol=1e-7)


def test_a_late_trade_reads_and_changes_only_what_follows(spark, sf_dir, capsys):
    ticks = read_table(spark, sf_dir, "ticks").where("symbol = 'ZQK'").cache()
    folder = run_folder(spark, "signals-test")
    late = ticks.where("ts >= '2025-06-01'").limit(1).cache()  # made up to be late
    ST.apply_trades(spark, ticks.join(late, "tick_id", "left_anti"), folder, 0)
    ST.apply_trades(spark, late, folder, 1)
    bars, signals, states = ST._tables(spark, folder)
    at = late.select(F.date_trunc("hour", "ts")).first()[0]
    assert signals.read().where("refresh = 1").agg(F.min("ts")).first()[0] == at
    assert signals.read().where(F.col("ts") >= at).agg(F.min("refresh")).first()[0] == 1
    changed = spark.createDataFrame([("ZQK", at)], "symbol string, from_ts timestamp")
    capsys.readouterr()
    refreshed(bars.read(), states, changed).explain()
    days = re.findall(r"PartitionFilters: \[[^]]*date#\d+ >= (\d{4}-\d\d-\d\d)", capsys.readouterr().out)
    assert days and min(days) > "2025-05-01"
    assert_frames_match(ST.read_tick_signals(spark, folder).toPandas(), batch_result(ticks), ("symbol", "ts"), atol=1e-7)
