"""Fits of all symbols at once: right on planted data, and each symbol's own."""

import datetime as dt

import numpy as np
import pytest

from candlewick.operators import symbol_fits as SF

START = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up points around known centres; the last feature repeats the first, and one symbol has too few points."""
    rng = np.random.default_rng(3)
    x = {}
    for i, (symbol, n) in enumerate((("A", 400), ("B", 90), ("C", 2))):
        at = np.array([[0, 0], [8, i], [0, 9]])[rng.integers(0, 3, n)] + rng.normal(0, 0.5, (n, 2))
        x[symbol] = np.column_stack([at, at[:, 0]])
    rows = [(s, START + dt.timedelta(hours=i), p.tolist()) for s, v in x.items() for i, p in enumerate(v)]
    return x, spark.createDataFrame(rows, "symbol string, ts timestamp, features array<double>").repartition(5)


def test_kmeans_finds_planted_centres_whatever_the_blocks(planted):
    x, points = planted
    told = [{r["symbol"]: r for r in SF.fit_kmeans_each(SF.point_blocks(points, size), k=3, starts=4).collect()} for size in (50, 10_000)]
    for found in told:
        assert set(found) == {"A", "B"}
        for symbol, r in found.items():
            centres = np.array(r["centres"])
            mine = ((x[symbol][:, None] - centres) ** 2).sum(2)
            assert np.allclose(r["score"], mine.min(1).sum()) and (r["n"], r["d"]) == x[symbol].shape
            assert all(np.allclose(centres[c], x[symbol][mine.argmin(1) == c].mean(0)) for c in range(3))
            assert mine.min(1).max() < 12
    assert all(np.allclose(told[0][s]["centres"], told[1][s]["centres"]) for s in "AB")


def test_mixture_scores_are_the_likelihood_of_its_parameters(planted):
    x, points = planted
    found = {r["symbol"]: r for r in SF.fit_mixture_each(SF.point_blocks(points, 50), k=3, starts=3).collect()}
    alone = SF.fit_mixture_each(SF.point_blocks(points.where("symbol = 'B'"), 50), k=3, starts=3).first()
    assert set(found) == {"A", "B"} and alone == found["B"]
    for symbol, r in found.items():
        density = np.zeros(len(x[symbol]))
        for w, m, c in zip(r["weights"], r["means"], r["covariances"]):
            cov, off = np.array(c).reshape(3, 3), x[symbol] - np.array(m)
            density += w * np.exp(-0.5 * np.einsum("nd,de,ne->n", off, np.linalg.inv(cov), off)) / np.sqrt((2 * np.pi) ** 3 * np.linalg.det(cov))
        assert np.isclose(-r["score"], np.log(density).sum(), rtol=1e-6) and np.isclose(sum(r["weights"]), 1)
        assert np.allclose(sorted(np.array(r["means"])[:, 1]), sorted([0, "AB".index(symbol), 9]), atol=0.4)


def test_symbols_with_one_block_need_no_job_per_round(spark, planted):
    _, points = planted
    blocks = SF.point_blocks(points)
    jobs = {}
    for most in (2, 60):
        spark.sparkContext.setJobGroup(f"fits-{most}", "fits")
        assert SF.fit_mixture_each(blocks, k=3, starts=3, most=most).count() == 2
        jobs[most] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"fits-{most}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[60] <= jobs[2] + 2
