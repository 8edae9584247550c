"""Trade screening in small blocks, and forecasts that never look past the split."""

import math
import random
import statistics

from pyspark.sql import functions as F

from candlewick.operators.forecast import forecast_up, with_outcomes
from candlewick.operators.screening import with_reference_prices
from candlewick.session import run_folder


def test_reference_prices_in_blocks_equal_brute_force(spark):
    rng = random.Random(4)
    odd = [None, math.nan, 0.0, -3.0, 500.0]  # made-up misprints
    rows = [(i, "AB"[i % 7 == 0], i // 3 * 700, rng.choice(odd) if rng.random() < 0.2 else rng.uniform(90, 110)) for i in range(600)]
    trades = spark.createDataFrame(rows, "tick_id long, symbol string, at long, price double").select("tick_id", "symbol", F.timestamp_seconds("at").alias("ts"), "price")
    found = {r["tick_id"]: r for r in with_reference_prices(trades.repartition(5), block=64).collect()}
    good = lambda p: p is not None and p > 0
    assert len(found) == len(rows)
    for symbol in "AB":
        series = [r for r in rows if r[1] == symbol]
        for i, (tick, _, _, price) in enumerate(series):
            near = [r[3] for r in series[:i] if good(r[3])][-10:] + [r[3] for r in series[i + 1 :] if good(r[3])][:10]
            expected = statistics.median(near)
            assert math.isclose(found[tick]["reference_price"], expected)
            assert found[tick]["bad_print"] == (not good(price) or price > 2 * expected or price < expected / 2)


def test_forecast_learns_from_earlier_bars_only(spark):
    rng = random.Random(5)
    rows = []
    for symbol in "ABC":
        close = 100.0
        for i in range(300):
            push = rng.choice([-1.0, 1.0])  # tells the next move nine times in ten
            rows.append((symbol, i, close, push if i % 11 else None))
            close += push * (1 if rng.random() < 0.9 else -1)

    def forecast(rows):
        bars = spark.createDataFrame(rows, "symbol string, at long, close double, push double").select("symbol", F.timestamp_seconds("at").alias("ts"), "close", "push")
        folder = run_folder(spark, "test_forecast")
        result = forecast_up(with_outcomes(bars), ["push"], folder).orderBy("symbol", "ts").collect()
        return result, {r["part"]: r["log_loss"] for r in spark.read.parquet(f"{folder}/losses").collect()}

    result, losses = forecast(rows)
    assert losses["train"] < 0.6 and losses["test"] < 0.6
    assert all(0 <= r["probability_up"] <= 1 for r in result)
    changed, _ = forecast([(s, i, c * 3 if i >= 240 else c, -9.0 if i >= 240 else p) for s, i, c, p in rows])
    for before, after in zip(result, changed):
        if before["part"] == "train":
            assert math.isclose(before["probability_up"], after["probability_up"], rel_tol=1e-9)
    flat, _ = forecast([("A", i, 5.0, 1.0) for i in range(10)])
    assert {r["probability_up"] for r in flat} == {0.0}
