"""Readers for the raw tables the jobs consume."""

from candlewick.sources.tables import (
    ASSETS,
    BAR_DELIVERIES,
    FEATURE_WRITES,
    FIT_RESULTS,
    STRATEGY_RUNS,
    TICKS,
    TRADE_SIGNALS,
    read_table,
)

__all__ = [
    "ASSETS",
    "BAR_DELIVERIES",
    "FEATURE_WRITES",
    "FIT_RESULTS",
    "STRATEGY_RUNS",
    "TICKS",
    "TRADE_SIGNALS",
    "read_table",
]
