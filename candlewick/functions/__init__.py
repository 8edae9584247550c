"""Column helpers shared by the operators."""

from candlewick.functions.columns import (
    BAR_VALUES,
    div,
    flag,
    guarded_greatest,
    guarded_least,
    nan_to_null,
    roll,
    series_window,
    utc_lit,
    whole_series,
)

__all__ = [
    "BAR_VALUES",
    "div",
    "flag",
    "guarded_greatest",
    "guarded_least",
    "nan_to_null",
    "roll",
    "series_window",
    "utc_lit",
    "whole_series",
]
