"""Several starts of an iterative model fit, keeping the best.

Each start is a chain of small Spark jobs (one per iteration). Starts are
independent, so they are submitted side by side from driver threads, the way
MLlib's tuning fits models with its ``parallelism`` setting; the cluster then
runs the jobs of several starts at once instead of idling between iterations
of one. The winner does not depend on the order in which starts finish.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")

DEFAULT_PARALLELISM = 4


def best_of_starts(
    fit_one: Callable[[int], R],
    seeds: Sequence[int],
    better: Callable[[R, R], bool],
    parallelism: int = DEFAULT_PARALLELISM,
) -> R:
    """Fit once per seed and return the best result.

    ``better(a, b)`` is true when ``a`` beats ``b``; on a tie the earlier seed wins.
    """
    seeds = list(seeds)
    workers = max(1, min(parallelism, len(seeds)))
    if workers == 1:
        results = [fit_one(s) for s in seeds]
    else:
        with ThreadPoolExecutor(max_workers=workers) as pool:
            results = list(pool.map(fit_one, seeds))
    best = results[0]
    for r in results[1:]:
        if better(r, best):
            best = r
    return best
