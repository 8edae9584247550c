"""Bars at every interval, from a few made-up trades."""

import datetime as dt
import re

from candlewick.operators.bars import interval_bars


def test_interval_bars_shuffle_trades_once_by_day(spark):
    at = [dt.datetime(2025, 3, 31, 23, 59), dt.datetime(2025, 4, 1, 0, 1), dt.datetime(2025, 4, 1, 13, 0)]
    rows = [("A", t, i, 10.0 + i, 1.0) for i, t in enumerate(at)]
    ticks = spark.createDataFrame([*rows, rows[0]], "symbol string, ts timestamp, tick_id long, price double, size double")
    bars = interval_bars(ticks)
    shuffled_by = re.findall(r"hashpartitioning\((.*?), \d+\)", bars._jdf.queryExecution().executedPlan().toString())
    assert shuffled_by and not any("tick_id" in keys or "bucket" in keys for keys in shuffled_by)
    found = {}
    for r in bars.collect():
        found.setdefault(r["bar_interval"], []).append((r["ts"], r["open"], r["close"], r["trades"]))
    assert len(found) == 13 and all(sum(b[3] for b in some) == 3 for some in found.values())
    assert found["1wk"] == [(dt.datetime(2025, 3, 31), 10.0, 12.0, 3)]
    assert sorted(found["3mo"]) == [(dt.datetime(2025, 1, 1), 10.0, 10.0, 1), (dt.datetime(2025, 4, 1), 11.0, 12.0, 2)]
