"""Indicators defined by a recurrence ``y = p*y_previous + q``.

EMA, MACD, RSI and ATR carry state from row to row, which no window frame can
express. One grouped ``applyInPandas`` per series evaluates all requested
recurrences together: it receives only the series it needs over Arrow, sorts by
time and runs a vectorised blocked scan (no per-row Python loop).

A row whose input is missing leaves the state unchanged. Warm-up rules follow
the indicator definitions documented on each helper.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.session import ship_code

EMA_PERIODS = (12, 26, 50, 100)
RSI_PERIODS = (14, 21)

# Output columns each recurrence group produces, in order.
GROUP_COLUMNS = {
    "ema": tuple(f"ema_{n}" for n in EMA_PERIODS),
    "macd": ("macd", "macd_signal", "macd_histogram"),
    "rsi": tuple(f"rsi_{n}" for n in RSI_PERIODS) + ("rsi_divergence",),
    "atr": ("true_range", "atr"),
}
INT_COLUMNS = {"rsi_divergence"}


def linear_scan(q: np.ndarray, p: float, carry: float = 0.0) -> np.ndarray:
    """``y[k] = p*y[k-1] + q[k]`` with ``y[-1] = carry``, vectorised.

    Within a block of L rows, ``y[j] = p^(j+1)*carry + p^j * cumsum(q[i]/p^i)``.
    Blocks are short enough that ``p^-L`` stays far from overflow, and each
    block's last value carries into the next.
    """
    n = len(q)
    y = np.empty(n)
    if n == 0:
        return y
    block = n if p >= 1.0 or p <= 0.0 else max(1, min(n, 2048, int(230.0 / -np.log(p))))
    for start in range(0, n, block):
        seg = q[start : start + block]
        powers = p ** np.arange(len(seg), dtype=float)
        y[start : start + len(seg)] = powers * (p * carry + np.cumsum(seg / powers))
        carry = y[start + len(seg) - 1]
    return y


def ema_values(x: np.ndarray, n: int, alpha: float | None = None) -> np.ndarray:
    """EMA seeded with the first non-null value; NaN inputs output NaN.

    ``y = (1-a)*y_previous + a*x`` with ``a = 2/(n+1)`` unless given.
    """
    a = 2.0 / (n + 1) if alpha is None else alpha
    out = np.full(len(x), np.nan)
    known = ~np.isnan(x)
    v = x[known]
    if len(v) == 0:
        return out
    q = a * v
    q[0] = v[0]
    out[known] = linear_scan(q, 1.0 - a)
    return out


def ema_series(close: np.ndarray, n: int) -> np.ndarray:
    """``ema_n``: NULL while the row number is below n or the close is NULL."""
    out = ema_values(close, n)
    out[: n - 1] = np.nan
    return out


def macd_series(close: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9):
    """MACD line, signal line and histogram.

    The signal is an EMA of the non-null MACD values, seeded with the first one
    and shown once ``signal`` of them have been seen.
    """
    line = ema_series(close, fast) - ema_series(close, slow)
    sig = ema_values(line, signal)
    seen = np.cumsum(~np.isnan(line))
    sig[(seen < signal) | np.isnan(line)] = np.nan
    return line, sig, line - sig


def rsi_series(close: np.ndarray, n: int) -> np.ndarray:
    """Wilder RSI: gains and losses smoothed with ``a = 1/n``.

    Both start at 0 on row 1; a NULL change leaves them unchanged. NULL while
    the row number is below n; 100 when the average loss is 0.
    """
    m = len(close)
    out = np.full(m, np.nan)
    if m == 0:
        return out
    d = np.empty(m)
    d[0] = 0.0
    d[1:] = close[1:] - close[:-1]
    known = ~np.isnan(d)
    gain = np.maximum(d[known], 0.0) / n
    loss = np.maximum(-d[known], 0.0) / n
    gain[0] = 0.0
    loss[0] = 0.0
    g = linear_scan(gain, 1.0 - 1.0 / n)
    lo = linear_scan(loss, 1.0 - 1.0 / n)
    # carry the state over rows with an unknown change
    idx = np.maximum.accumulate(np.where(known, np.arange(m), 0))
    pos = np.cumsum(known) - 1
    g_all = g[pos[idx]]
    l_all = lo[pos[idx]]
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(l_all == 0.0, 100.0, 100.0 - 100.0 / (1.0 + g_all / l_all))
    out[:] = rsi
    out[: n - 1] = np.nan
    return out


def rsi_divergence(close: np.ndarray, rsi: np.ndarray, lag: int = 10, warmup: int = 20) -> np.ndarray:
    """1 for a bullish and -1 for a bearish divergence between close and RSI."""
    m = len(close)
    c10 = np.full(m, np.nan)
    r10 = np.full(m, np.nan)
    c10[lag:] = close[:-lag] if m > lag else c10[lag:]
    r10[lag:] = rsi[:-lag] if m > lag else r10[lag:]
    with np.errstate(invalid="ignore"):
        bull = (close < c10) & (rsi > r10) & (rsi < 40)
        bear = (close > c10) & (rsi < r10) & (rsi > 60)
    out = np.where(bull, 1, np.where(bear, -1, 0))
    out[:warmup] = 0
    return out.astype("int32")


def atr_series(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 14):
    """True range and ATR with a zero warm-up.

    ATR is 0 on rows 1..n-1, the mean true range of rows 1..n on row n, then
    ``((n-1)*atr_previous + TR)/n``. A NULL true range outputs NULL and keeps
    the state.
    """
    m = len(close)
    c1 = np.concatenate([[np.nan], close[:-1]])
    terms = np.vstack([high - low, np.abs(high - c1), np.abs(low - c1)])
    with np.errstate(invalid="ignore"):
        all_nan = np.isnan(terms).all(axis=0)
        tr = np.where(all_nan, np.nan, np.nanmax(np.where(np.isnan(terms), -np.inf, terms), axis=0))
    atr = np.full(m, np.nan)
    if m == 0:
        return tr, atr
    head = min(m, n - 1)
    atr[:head] = 0.0
    if m >= n:
        first = tr[:n]
        seed = np.nanmean(first) if (~np.isnan(first)).any() else np.nan
        atr[n - 1] = seed
        rest = tr[n:]
        known = ~np.isnan(rest)
        atr[n:][known] = linear_scan(rest[known] / n, (n - 1.0) / n, carry=seed)
    atr[np.isnan(tr)] = np.nan
    return tr, atr


def _compute(pdf: pd.DataFrame, groups: Iterable[str]) -> pd.DataFrame:
    pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
    close = pdf["close"].to_numpy(dtype=float, na_value=np.nan)
    groups = set(groups)
    if "ema" in groups:
        for n in EMA_PERIODS:
            pdf[f"ema_{n}"] = ema_series(close, n)
    if "macd" in groups:
        line, sig, hist = macd_series(close)
        pdf["macd"], pdf["macd_signal"], pdf["macd_histogram"] = line, sig, hist
    if "rsi" in groups:
        for n in RSI_PERIODS:
            pdf[f"rsi_{n}"] = rsi_series(close, n)
        pdf["rsi_divergence"] = rsi_divergence(close, pdf["rsi_14"].to_numpy())
    if "atr" in groups:
        high = pdf["high"].to_numpy(dtype=float, na_value=np.nan)
        low = pdf["low"].to_numpy(dtype=float, na_value=np.nan)
        pdf["true_range"], pdf["atr"] = atr_series(high, low, close)
    return pdf


def with_recurrences(
    bars: DataFrame,
    groups: Sequence[str] = ("ema", "macd", "rsi", "atr"),
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Append recurrence indicators to every row of ``bars``.

    All columns of ``bars`` pass through, so window indicators computed before
    this step share its exchange on the series key. NULL doubles become NaN
    inside the function and NULL again on the way out.
    """
    unknown = set(groups) - set(GROUP_COLUMNS)
    if unknown:
        raise ValueError(f"unknown recurrence groups: {sorted(unknown)}")
    fields = list(bars.schema.fields)
    for g in groups:
        for name in GROUP_COLUMNS[g]:
            dtype = T.IntegerType() if name in INT_COLUMNS else T.DoubleType()
            fields.append(T.StructField(name, dtype))
    schema = T.StructType(fields)
    chosen = tuple(groups)
    doubles = [f.name for f in fields if isinstance(f.dataType, T.DoubleType)]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = _compute(pdf, chosen)
        return out[[f.name for f in fields]]

    ship_code(bars.sparkSession)
    result = bars.groupBy(*keys).applyInPandas(run, schema)
    return result.select(
        *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in doubles else F.col(c) for c in schema.names]
    )
