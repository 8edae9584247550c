"""Gaps, metric histories and similar windows against brute force on small made-up tables."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.operators import fit_results as FR
from candlewick.operators import gaps
from candlewick.operators.similar import similar_windows
from candlewick.session import run_folder

START = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("span", [3, 50_000])
def test_gaps_match_a_list_of_all_times(spark, monkeypatch, span):
    monkeypatch.setattr(gaps, "SPAN", span)
    rng = random.Random(span)
    delivered, stored = [], []
    for symbol in "ABCD":
        hours = {rng.randrange(60) for _ in range(rng.choice([1, 10, 40]))}
        kept = {h for h in hours if rng.random() < 0.6 and symbol != "D"}
        delivered += [(symbol, "1h", START + dt.timedelta(hours=h)) for h in hours for _ in range(rng.choice([1, 2]))]
        delivered.append((symbol, "1h", START + dt.timedelta(minutes=30)))  # not a bar's time, but within the span
        delivered.append((symbol, "5m", START))
        stored += [(symbol, "1h", START + dt.timedelta(hours=h)) for h in kept]
    expected = []
    for symbol in "ABCD":
        sent = {t for s, i, t in delivered if s == symbol and i == "1h"}
        lacking = [t for h in range(61) if min(sent) <= (t := START + dt.timedelta(hours=h)) <= max(sent) and (symbol, "1h", t) not in stored]
        runs = []
        for t in lacking:
            if runs and t - runs[-1][-1] == dt.timedelta(hours=1):
                runs[-1].append(t)
            else:
                runs.append([t])
        expected += [(symbol, "1h", r[0], r[-1], len(r), sum(t in sent for t in r)) for r in runs]
    frame = lambda rows: spark.createDataFrame(rows, "symbol string, bar_interval string, ts timestamp")
    assert sorted(map(tuple, gaps.missing_ranges(frame(stored), frame(delivered)).collect())) == sorted(expected)


def test_metric_history_is_the_same_in_any_split(spark, small_dir):
    records = spark.read.parquet(f"{small_dir}/fit_results.parquet").cache()
    told = {}
    for name, parts in (("one", [records]), ("split", [records.where(F.col("result_id") % 3 == n) for n in (2, 0, 0, 1)])):
        stored = FR.metric_store(spark, f"{run_folder(spark, 'metrics-test')}/metrics")
        for part in parts:
            stored.upsert(FR.metrics_as_rows(part))
        told[name] = sorted(map(tuple, FR.metric_history(stored.read()).collect()), key=str)
    assert told["one"] == told["split"] and told["one"]


def nearest(series: dict, length: int, ahead: int, count: int) -> list[tuple]:
    """The nearest windows by measuring all of them."""
    def shape(x):
        x = np.array(x, float)
        return (x - x.mean()) / x.std() if x.max() > x.min() else 0 * x

    found = []
    for name, closes in series.items():
        newest = max((e for e in range(length, len(closes) + 1) if None not in closes[e - length : e]), default=None)
        if newest is None:
            continue
        asked, rows = shape(closes[newest - length : newest]), []
        for other, c in series.items():
            for e in range(length - 1, min(len(c), newest - length) - ahead):
                if None not in c[e - length + 1 : e + 1] and c[e + ahead] is not None:
                    distance = np.sqrt(((shape(c[e - length + 1 : e + 1]) - asked) ** 2).sum())
                    rows.append((round(distance, 9), other, e, c[e + ahead] / c[e] - 1))
        found += [(name, i + 1, *r) for i, r in enumerate(sorted(rows)[:count])]
    return found


def test_similar_windows_match_measuring_all(spark):
    rng = random.Random(6)
    series = {s: [None if rng.random() < 0.03 else float(rng.choice([3, 4, 5, 7])) for _ in range(n)] for s, n in (("A", 150), ("B", 90), ("C", 4), ("D", 40))}
    series["E"] = [5.0] * 60
    rows = [(s, START + dt.timedelta(hours=i), c) for s, closes in series.items() for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, close double").repartition(3)
    expected = nearest(series, 5, 3, 4)
    for block in (10, 50_000):
        found = similar_windows(bars, length=5, ahead=3, count=4, block=block).orderBy("symbol", "rank").collect()
        hour = lambda t: int((t - START).total_seconds() // 3600)
        got = [(r["symbol"], r["rank"], round(r["distance"], 9), r["match_symbol"], hour(r["match_end_ts"]), r["next_return"]) for r in found]
        assert [g[:5] for g in got] == [e[:5] for e in expected]
        assert np.allclose([g[5] for g in got], [e[5] for e in expected])
        assert all(hour(r["match_end_ts"]) - hour(r["match_start_ts"]) == 4 for r in found)
