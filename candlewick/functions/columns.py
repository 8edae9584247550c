"""Column expressions used across the operators.

All of them are plain Spark SQL expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

BAR_VALUES = ("open", "high", "low", "close", "volume")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_window(keys: Sequence[str] = ("symbol",), order: str = "ts") -> WindowSpec:
    """Window over one series: partitioned by its key columns, in time order.

    Every trailing frame, lag and running total of a stage uses this one spec, so
    Spark evaluates them with a single exchange and a single sort.
    """
    return Window.partitionBy(*keys).orderBy(order)


def roll(
    fn: Callable[[Column], Column],
    x: Column | str,
    n: int,
    window: WindowSpec,
) -> Column:
    """``fn`` over the last ``n`` rows including the current one.

    NULL unless all ``n`` rows of the frame hold a non-null ``x``; frames count
    rows, not time.
    """
    frame = window.rowsBetween(1 - n, 0)
    x = col(x)
    return F.when(F.count(x).over(frame) == n, fn(x).over(frame))


def flag(condition: Column) -> Column:
    """1 where the condition holds, 0 otherwise (unknown counts as 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def div(a: Column | str, b: Column | str) -> Column:
    """Division that gives NULL for a zero divisor instead of failing."""
    return F.try_divide(col(a), col(b))


def nan_to_null(x: Column | str) -> Column:
    """Replace NaN by NULL, so comparisons treat it as missing."""
    x = col(x)
    return F.when(~F.isnan(x), x)


def guarded_greatest(*cols: Column | str) -> Column:
    """``greatest`` that is NULL when any input is NULL."""
    cs = [col(c) for c in cols]
    cond = cs[0].isNotNull()
    for c in cs[1:]:
        cond = cond & c.isNotNull()
    return F.when(cond, F.greatest(*cs))


def guarded_least(*cols: Column | str) -> Column:
    """``least`` that is NULL when any input is NULL."""
    cs = [col(c) for c in cols]
    cond = cs[0].isNotNull()
    for c in cs[1:]:
        cond = cond & c.isNotNull()
    return F.when(cond, F.least(*cs))


def whole_series(keys: Sequence[str] = ("symbol",), order: str = "ts") -> WindowSpec:
    """Frame covering the whole series, on the same spec as :func:`series_window`."""
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def utc_lit(value: dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time.

    Naive datetimes are read as UTC, independent of the driver's zone.
    """
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)
