"""Streaming jobs against their batch results, and the CSV export round trip.

Streams read small built Parquet files in two installments with a restart in
between; the final tables must equal the batch computation over all rows.
All trades, writes and bars here are made up for the test.
"""

import datetime as dt

import pytest
from candlewick.operators import store as S
from candlewick.sources.tables import FEATURE_WRITES
from candlewick.streaming import features as SF
from tests.compare import assert_frames_match

T0 = dt.datetime(2025, 3, 1, 10, 0, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def tick_rows():
    first = [
        (1, "ZQK", at(1), 10.0, 1.0, "buy", "X", at(1)),
        (2, "ZQK", at(1), 11.0, None, "sell", "X", at(2)),  # same ts as trade 1, tick_id breaks the tie
        (3, "ZQK", at(30), 9.0, 0.0, None, "X", at(31)),
        (4, "ABC", at(5), 100.0, 2.0, "buy", "Y", at(6)),
        (5, "ZQK", at(70), 12.0, 3.0, "buy", "X", at(71)),
    ]
    second = [
        (2, "ZQK", at(1), 11.0, None, "sell", "X", at(90)),  # re-sent copy, later arrival
        (6, "ZQK", at(20), 8.0, 1.5, "sell", "X", at(60 * 30)),  # a day late, still inside its hour
        (7, "ABC", at(65), 101.0, 1.0, "buy", "Y", at(60 * 30 + 1)),
        (4, "ABC", at(5), 100.0, 2.0, "buy", "Y", at(60 * 30 + 2)),  # re-sent again
    ]
    return first, second


def write_rows():
    ts = T0
    first = [
        (1, "ZQK", ts, "rsi_14", 50.0, at(1)),
        (2, "ZQK", ts, "macd", 0.5, at(2)),
        (3, "ABC", ts, "rsi_14", None, at(3)),  # a key with only null writes stays absent
    ]
    second = [
        (4, "ZQK", ts, "rsi_14", 55.0, at(10)),
        (5, "ZQK", ts, "macd", None, at(11)),  # a null write keeps the earlier value
        (6, "ABC", ts, "macd", float("nan"), at(12)),
    ]
    late = [(7, "ZQK", ts, "rsi_14", 40.0, at(5))]  # arrives last but was written before write 4
    return first, second, late


def test_feature_stream_keeps_latest_write_after_restart(spark, tmp_path):
    first, second, late = write_rows()
    source, table, checkpoint = (str(tmp_path / n) for n in ("landing", "features", "checkpoint"))
    for rows in (first, second, late):
        spark.createDataFrame(rows, FEATURE_WRITES).coalesce(1).write.mode("append").parquet(source)
        SF.start_feature_store(spark, source, table, checkpoint).awaitTermination()
    got = SF.read_feature_store(spark, table).toPandas()
    batch = S.feature_table(spark, "unused").newest_per_key(
        S.writes_as_rows(spark.createDataFrame(first + second + late, FEATURE_WRITES))
    )
    want = batch.select(*got.columns).toPandas()
    assert_frames_match(got, want, ["symbol", "ts", "feature_name"])
    values = {(r.symbol, r.feature_name): r.feature_value for r in got.itertuples()}
    assert values == {("ZQK", "rsi_14"): 55.0, ("ZQK", "macd"): 0.5}


@pytest.fixture
def stored_bars(spark):
    rows = []
    for sym, interval, step, n in [("ZQK", "1h", 1, 30), ("ZQK", "1d", 24, 5), ("AB", "1h", 1, 3)]:
        for i in range(n):
            t = T0 + dt.timedelta(hours=step * i)
            rows.append((sym, interval, t, 1.0 + i, 2.0 + i, 0.5 + i, 1.5 + i, 0.0 if i == 1 else 10.0 * i))
    return spark.createDataFrame(
        rows, "symbol string, bar_interval string, ts timestamp, open double, high double, low double, close double, volume double"
    )
