"""Order-independent comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm_ts(s: pd.Series) -> pd.Series:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        return s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
    if pd.api.types.is_datetime64_any_dtype(s):
        return s.astype("datetime64[us]")
    return s


def normalise(df: pd.DataFrame, keys) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        df[c] = _norm_ts(df[c])
    return df.sort_values(list(keys), kind="stable").reset_index(drop=True)


def _is_null(x) -> bool:
    if x is None or x is pd.NaT or x is pd.NA:
        return True
    return isinstance(x, (float, np.floating)) and math.isnan(x)


def _as_map(x):
    if isinstance(x, dict) and set(x) == {"key", "value"} and not isinstance(x["key"], str):
        return dict(zip(list(x["key"]), list(x["value"])))
    if isinstance(x, list) and x and all(isinstance(e, tuple) and len(e) == 2 for e in x):
        return dict(x)
    return x


def _same(a, b, rtol: float, atol: float) -> bool:
    a, b = _as_map(a), _as_map(b)
    if isinstance(a, (list, tuple, np.ndarray)) and isinstance(b, (list, tuple, np.ndarray)):
        if len(a) == len(b) == 0:
            return True
    if isinstance(a, (list, np.ndarray)) or isinstance(b, (list, np.ndarray)):
        pass
    elif _is_null(a) or _is_null(b):
        return _is_null(a) and _is_null(b)
    if isinstance(a, (list, tuple, np.ndarray)) or isinstance(b, (list, tuple, np.ndarray)):
        if _is_null(a) or _is_null(b) or not isinstance(a, (list, tuple, np.ndarray)) or not isinstance(b, (list, tuple, np.ndarray)):
            return False
        return len(a) == len(b) and all(_same(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k], rtol, atol) for k in a)
    if isinstance(a, (float, int, np.floating, np.integer)) and isinstance(b, (float, int, np.floating, np.integer)):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= atol + rtol * max(abs(a), abs(b))
    if isinstance(a, (dt.date, pd.Timestamp)) and isinstance(b, (dt.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys, rtol=1e-9, atol=1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = normalise(actual, keys)
    e = normalise(expected, keys)
    bad = []
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if not _same(x, y, rtol, atol):
                bad.append((c, i, x, y))
                if len(bad) > 10:
                    break
    assert not bad, "mismatches (column, row, actual, expected):\n" + "\n".join(map(str, bad[:10])) + "\nkeys: " + str(
        [tuple(a.loc[i, list(keys)]) for _, i, _, _ in bad[:3]]
    )
