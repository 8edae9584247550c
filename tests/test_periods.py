"""Indicators over chosen periods: the same whatever the blocks, and equal to the standard columns."""

import random

import pytest
from pyspark.sql import functions as F

from candlewick.operators import features as FE
from candlewick.plans import indicators

STANDARD = {"sma": (20, 50), "ema": (12, 26), "rsi": (14, 21), "macd": (12, 26, 9), "atr": (14,)}


@pytest.fixture(scope="module")
def bars(spark):
    """Made-up hourly series with missing values, one of them over several months, one of a single bar."""
    rng, rows = random.Random(8), []
    for symbol, n in (("LONG", 2000), ("SHORT", 30), ("ONE", 1), ("NONE", 5)):
        close = 100.0
        for i in range(n):
            close = max(1.0, close + rng.choice([0, rng.gauss(0, 2)]))
            values = [close + 1, close - 1, close] if symbol != "NONE" else [None] * 3
            values = [None if rng.random() < 0.05 else v for v in values]
            rows.append((symbol, 1_700_000_000 + 3600 * i, *values))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "symbol string, s long, high double, low double, close double")
    return df.withColumns({"ts": F.timestamp_seconds("s"), "open": F.col("close"), "volume": F.lit(1.0)}).drop("s").cache()


def test_catalog_describes_every_indicator(spark, small_dir):
    rows = indicators.indicator_catalog(spark, small_dir).collect()
    assert {r["indicator"] for r in rows} == set(FE.INDICATORS) and len(rows) == 47
    assert all(r["description"] and r["kept"] == (2 * r["non_null"] >= r["bars"]) for r in rows)
