"""Jobs that build, filter and describe bar series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import BAR_VALUES
from candlewick.operators import bars as B
from candlewick.operators import indicators as I
from candlewick.operators import market as M
from candlewick.operators.screening import with_reference_prices
from candlewick.operators.similar import similar_windows
from candlewick.plans.common import current, hourly_bars, table
from candlewick.session import run_folder

AS_OF = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)


def bars_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every delivered bar, symbol taken from the file name."""
    return current(spark, data_dir)


def bars_scan(
    spark: SparkSession, data_dir: str, symbols: list[str] | None = None, interval: str = "1h"
) -> DataFrame:
    """Current bars of a set of symbols at one interval, NaN read as null.

    Symbols are matched upper-cased and trimmed. Without a list, every listed
    asset is read: a semi join with the asset dimension, which Spark broadcasts
    when it is small. The interval filter reaches the Parquet scan.
    """
    bars = current(spark, data_dir).filter(F.col("bar_interval") == interval)
    if symbols is None:
        listed = table(spark, data_dir, "assets").filter(F.col("listed")).select("symbol")
        bars = bars.join(listed, "symbol", "left_semi")
    else:
        bars = bars.filter(F.col("symbol").isin(sorted({s.strip().upper() for s in symbols})))
    return bars.select("symbol", "bar_interval", "ts", *BAR_VALUES)


def ticks_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade feed with each trade once, from its earliest arrival."""
    return B.unique_ticks(table(spark, data_dir, "ticks"))


def bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly OHLCV bars from raw trades, re-sent trades counted once."""
    return B.bars_from_trades(table(spark, data_dir, "ticks"))


def screen_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades with a misprinted price, set aside in a quarantine table; hourly bars of all others are written too."""
    folder = run_folder(spark, "screened_trades")
    with_reference_prices(ticks_load(spark, data_dir)).write.parquet(f"{folder}/trades")
    screened = spark.read.parquet(f"{folder}/trades")
    B.bars_from_trades(screened.where("not bad_print")).write.parquet(f"{folder}/bars")
    screened.where("bad_print").select("tick_id", "symbol", "ts", "price", "reference_price").write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def interval_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars from raw trades at all 13 intervals, from one minute to three months."""
    return B.interval_bars(table(spark, data_dir, "ticks"))


def bollinger_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each symbol's latest hourly close sits in its Bollinger band.

    Trades become hourly bars, then returns and bands are computed in one
    window stage; the latest bar is picked with ``lead`` on the same window.
    """
    bars = B.bars_from_trades(table(spark, data_dir, "ticks")).select("symbol", "ts", *BAR_VALUES)
    enriched = I.bollinger(I.with_returns(bars)).withColumn("_is_last", M.last_bar_flag())
    return enriched.filter("_is_last").select(
        "symbol",
        F.col("ts").alias("last_ts"),
        "close",
        "ret",
        "bb_lower",
        "bb_middle",
        "bb_upper",
        "bb_position",
    )


def bars_resample(spark: SparkSession, data_dir: str, unit: str = "1d") -> DataFrame:
    """Hourly current bars rolled up to daily (default), weekly or monthly bars."""
    return B.resample_bars(hourly_bars(spark, data_dir), unit)


def bars_range(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    start: str | None = "2025-03-01",
    end: str | None = "2025-03-31",
) -> DataFrame:
    """Bars of one symbol between two dates (end date inclusive).

    Without a symbol, the one with the most current bars (ties by code) is used.
    """
    bars = current(spark, data_dir).drop("batch_id")
    if symbol is None:
        top = bars.groupBy("symbol").count().orderBy(F.desc("count"), "symbol").limit(1).collect()
        if not top:
            return bars.limit(0)
        symbol = top[0]["symbol"]
    return M.bars_in_range(bars, symbol, start, end)


def bars_lookback(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, period: str = "1mo"
) -> DataFrame:
    """Bars in the trailing period before ``as_of``, all symbols and intervals."""
    return M.bars_lookback(current(spark, data_dir).drop("batch_id"), as_of, period)


def bars_tail(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n latest bars of every series with the whole series' count and bounds."""
    return M.tail_bars(current(spark, data_dir).drop("batch_id"), n)


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the latest hourly bar's price, change, volume, high and low."""
    return M.market_overview(hourly_bars(spark, data_dir))


def market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of hourly closes for every ordered pair of symbols."""
    return M.market_correlation(hourly_bars(spark, data_dir))


def market_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """All symbols' hourly bars aligned on time as symbol -> value maps."""
    return M.market_wide(hourly_bars(spark, data_dir))


def similar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earlier windows most like each symbol's newest 20 hourly closes, and what prices did next."""
    return similar_windows(hourly_bars(spark, data_dir), length=20, ahead=20, count=5)
