"""Building bar series: from vendor files, from trades, and rolled up in time.

The bar table has one row per ``(symbol, bar_interval, ts)`` with the five values
``open high low close volume``. Hourly bars are its ``1h`` rows, one series per
symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import BAR_VALUES, nan_to_null

BAR_COLUMNS = ("symbol", "bar_interval", "ts", *BAR_VALUES)

# Bucket units accepted by ``resample_bars``: daily, Monday-based weekly, monthly.
RESAMPLE_UNITS = {"1d": "day", "1wk": "week", "1mo": "month"}

# Lengths in minutes of the intervals that count from midnight.
MINUTE_INTERVALS = {"1m": 1, "2m": 2, "5m": 5, "15m": 15, "30m": 30, "60m": 60, "90m": 90, "1h": 60}


def interval_starts(ts: Column) -> dict[str, Column]:
    """The start of the bar that holds a time, for every bar interval.

    Minutes and hours count from midnight, five-day bars from 1970-01-01, weeks
    start on Monday, and three months are a calendar quarter; all in UTC.
    """
    day = F.date_trunc("day", ts)
    minute = F.floor((F.unix_seconds(ts) - F.unix_seconds(day)) / 60)
    starts = {
        name: F.timestamp_seconds(F.unix_seconds(day) + F.floor(minute / length) * (60 * length))
        for name, length in MINUTE_INTERVALS.items()
    }
    five_days = F.timestamp_seconds(F.floor(F.unix_seconds(ts) / (5 * 86400)) * (5 * 86400))
    calendar = {"1wk": "week", "1mo": "month", "3mo": "quarter"}
    return starts | {"1d": day, "5d": five_days} | {name: F.date_trunc(unit, ts) for name, unit in calendar.items()}


def symbol_from_file(file_name: Column | str = "file_name") -> Column:
    """The symbol of a vendor file: its name before the first '-', upper-cased.

    The symbol column inside the files is unreliable (null, lower case, padded or
    a pair), so the file name decides.
    """
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.upper(F.substring_index(c, "-", 1))


def deliveries_normalised(deliveries: DataFrame) -> DataFrame:
    """Delivered rows with the file symbol and NaN values read as NULL."""
    return deliveries.select(
        symbol_from_file().alias("symbol"),
        "bar_interval",
        "ts",
        *[nan_to_null(c).alias(c) for c in BAR_VALUES],
        "batch_id",
        "row_in_file",
        "received_at",
        "file_name",
    )


def current_bars(deliveries: DataFrame) -> DataFrame:
    """Resolve revisions and repeated lines to the newest delivered version.

    For each ``(symbol, bar_interval, ts)`` the row of the latest ``received_at``,
    then the largest ``batch_id``, then the largest ``row_in_file`` wins. Written
    as one ``max_by`` aggregate, so Spark combines map-side before the shuffle and
    a hot symbol spreads over its many timestamps.
    """
    d = deliveries_normalised(deliveries)
    newest = F.max_by(
        F.struct(*BAR_VALUES, "batch_id"),
        F.struct("received_at", "batch_id", "row_in_file"),
    )
    return (
        d.groupBy("symbol", "bar_interval", "ts")
        .agg(newest.alias("v"))
        .select("symbol", "bar_interval", "ts", *[F.col(f"v.{c}").alias(c) for c in (*BAR_VALUES, "batch_id")])
    )


def hourly(bars: DataFrame) -> DataFrame:
    """The ``1h`` series of a bar table, keyed by ``(symbol, ts)``."""
    return bars.filter(F.col("bar_interval") == "1h").select("symbol", "ts", *BAR_VALUES)


def unique_ticks(ticks: DataFrame) -> DataFrame:
    """One row per ``tick_id`` from its earliest arrival, with the copy count.

    Re-sent trades repeat the values of the original, so the earliest
    ``ingest_ts`` picks a deterministic copy regardless of arrival order.
    """
    first = F.min_by(
        F.struct("symbol", "ts", "price", "size", "side", "venue", "ingest_ts"),
        F.struct("ingest_ts"),
    )
    return ticks.groupBy("tick_id").agg(
        first.alias("t"), (F.count(F.lit(1)) - 1).cast("int").alias("resent")
    ).select(
        "tick_id",
        "t.symbol",
        "t.ts",
        "t.price",
        "t.size",
        "t.side",
        "t.venue",
        "t.ingest_ts",
        "resent",
    )


def bars_from_trades(ticks: DataFrame, unit: str = "hour", keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """OHLCV bars per symbol and time bucket from raw trades.

    Re-sent copies share symbol, ts and tick_id, so a first aggregate on
    ``(symbol, bucket, tick_id)`` removes them; the bar aggregate then combines
    map-side, so the shuffle carries one partial row per bucket and partition.
    Open and close break ties on ``ts`` by ``tick_id``. ``keys`` are the symbol
    and columns that follow from the time bucket.
    """
    trades = (
        ticks.select(*keys, F.date_trunc(unit, "ts").alias("bucket"), "tick_id", "ts", "price", "size")
        .groupBy(*keys, "bucket", "tick_id")
        .agg(F.min("ts").alias("ts"), F.min("price").alias("price"), F.min("size").alias("size"))
    )
    order = F.struct("ts", "tick_id")
    return (
        trades.groupBy(*keys, "bucket")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.coalesce(F.sum("size"), F.lit(0.0)).alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
        .withColumnRenamed("bucket", "ts")
    )


def interval_bars(ticks: DataFrame) -> DataFrame:
    """OHLCV bars from raw trades at every bar interval.

    Trades are shuffled once, by symbol and day, and become minute bars there.
    Intervals of up to a day are whole numbers of minutes within one day, so
    their bars are built from the minute bars in place; longer intervals are
    built from day bars, far fewer rows than the trades.
    """
    starts = {name: F.struct(F.lit(name).alias("bar_interval"), at.alias("start")) for name, at in interval_starts(F.col("ts")).items()}
    short = [starts.pop(name) for name in (*MINUTE_INTERVALS, "1d")]

    def merged(bars: DataFrame, *keys: str | Column) -> DataFrame:
        return bars.groupBy(*keys).agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("trades").alias("trades"),
        )

    trades = ticks.select("symbol", F.date_trunc("day", "ts").alias("day"), "tick_id", "ts", "price", "size").repartition("symbol", "day")
    minutes = bars_from_trades(trades, "minute", ("symbol", "day"))
    each = lambda bars, intervals: bars.withColumn("of", F.explode(F.array(*intervals))).select("*", "of.*")
    within = merged(each(minutes, short), "symbol", "day", "bar_interval", "start")
    days = merged(minutes, "symbol", "day").withColumnRenamed("day", "ts")
    beyond = merged(each(days, starts.values()), "symbol", "bar_interval", "start")
    columns = ("bar_interval", "symbol", F.col("start").alias("ts"), "open", "high", "low", "close", "volume", "trades")
    return within.select(*columns).unionByName(beyond.select(*columns))


def resample_bars(bars: DataFrame, unit: str = "1d", keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Roll bars up to daily, weekly (Monday) or monthly buckets.

    Open is the earliest non-null open, close the latest non-null close; high,
    low and volume skip nulls; ``bars`` counts every input bar of the bucket.
    """
    if unit not in RESAMPLE_UNITS:
        raise ValueError(f"unit must be one of {sorted(RESAMPLE_UNITS)}, got {unit!r}")
    bucket = F.date_trunc(RESAMPLE_UNITS[unit], "ts")
    return (
        bars.withColumn("bucket", bucket)
        .groupBy(*keys, "bucket")
        .agg(
            F.min_by("open", F.when(F.col("open").isNotNull(), F.col("ts"))).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", F.when(F.col("close").isNotNull(), F.col("ts"))).alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("bars"),
        )
        .withColumnRenamed("bucket", "ts")
    )
