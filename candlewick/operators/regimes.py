"""Market regimes: mixture fits, transitions between labels and regime types."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.fitting import best_of_starts

#: Added to every variance of a mixture's components.
RIDGE = 1e-6


def transitions(labels: DataFrame, k: int = 4) -> DataFrame:
    """Row-normalised k x k counts of consecutive labels within each symbol.

    A label with no outgoing pair gets ``1/k`` in every cell. The k x k grid
    is built from a range, so all cells appear with zero counts included.
    """
    w = Window.partitionBy("symbol").orderBy("ts")
    pairs = labels.withColumn("to_regime", F.lead("regime").over(w)).filter(F.col("to_regime").isNotNull())
    counts = pairs.groupBy(F.col("regime").alias("from_regime"), "to_regime").agg(F.count(F.lit(1)).alias("count"))
    spark = labels.sparkSession
    grid = (
        spark.range(k)
        .select(F.col("id").cast("int").alias("from_regime"))
        .withColumn("to_regime", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    )
    df = grid.join(counts, ["from_regime", "to_regime"], "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("long")
    )
    out = F.sum("count").over(Window.partitionBy("from_regime"))
    prob = F.when(out == 0, F.lit(1.0 / k)).otherwise(F.col("count") / out)
    return df.select("from_regime", "to_regime", "count", prob.alias("probability"))


def regime_type(mean_ret: Column, mean_volatility: Column, up: float = 0.01, vol: float = 0.02) -> Column:
    """``bull``/``bear``/``sideways`` from the mean return, then ``_volatile``/``_stable``."""
    trend = F.when(mean_ret > up, "bull").when(mean_ret < -up, "bear").otherwise("sideways")
    spread = F.when(mean_volatility > vol, "_volatile").otherwise("_stable")
    return F.concat(trend, spread)


def summary(rows: DataFrame) -> DataFrame:
    """Per regime: size, share, mean raw return and volatility, and its type."""
    stats = rows.groupBy("regime").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg("raw_ret").alias("mean_ret"),
        F.avg("raw_volatility").alias("mean_volatility"),
    )
    total = F.sum("size").over(Window.partitionBy())
    return stats.select(
        F.col("regime").cast("int").alias("regime"),
        "size",
        (100.0 * F.col("size") / total).alias("percentage"),
        "mean_ret",
        "mean_volatility",
        regime_type(F.col("mean_ret"), F.col("mean_volatility")).alias("regime_type"),
    )


def regime_signal(regime_type_col: Column, bull: str = "bull", bear: str = "bear") -> Column:
    """1 for a type starting with ``bull``, -1 with ``bear``, else 0 (also when unlabelled)."""
    return (
        F.when(regime_type_col.startswith(bull), 1)
        .when(regime_type_col.startswith(bear), -1)
        .otherwise(0)
    )


def fit_mixture(
    points: DataFrame,
    k: int = 4,
    seed: int = 42,
    starts: int = 1,
    column: str = "features",
    tol_per_point: float = 1e-3,
    max_iter: int = 100,
):
    """Best of ``starts`` full-covariance Gaussian mixture fits, with its log-likelihood over the points.

    EM stops when the mean log-likelihood per point changes by less than
    ``tol_per_point``; MLlib's tolerance applies to the summed log-likelihood,
    so it is scaled by the number of points. Starts run one after another:
    each EM step decomposes covariance matrices on the driver, and fits run
    side by side in one driver made later decompositions fail to converge.
    """
    data = points.select(array_to_vector(column).alias("v")).persist()
    try:
        tol = tol_per_point * max(1, data.count())

        def fit_one(s: int):
            model = GaussianMixture(
                k=k, seed=s, tol=tol, maxIter=max_iter, featuresCol="v", probabilityCol="p", predictionCol="c"
            ).fit(data)
            return model, log_likelihood(model, data.select(vector_to_array("v").alias("x")), "x")

        return best_of_starts(fit_one, [seed + s for s in range(starts)], lambda a, b: a[1] > b[1], parallelism=1)
    finally:
        data.unpersist()


def _log_densities(model) -> Callable[[pd.Series], np.ndarray]:
    """The log of weight times density of every component, for a series of points.

    Every variance gets a small ridge, as features that follow from each other
    leave a component no spread in some direction.
    """
    parts = []
    for weight, row in zip(model.weights, model.gaussiansDF.collect()):
        values, vectors = np.linalg.eigh(row["cov"].toArray())
        values = np.maximum(values, 0.0) + RIDGE
        parts.append((row["mean"].toArray(), vectors / np.sqrt(values), np.log(weight) - 0.5 * np.log(2 * np.pi * values).sum()))

    def logs(rows: pd.Series) -> np.ndarray:
        x = np.array(rows.tolist(), float).reshape(len(rows), -1)
        return np.column_stack([scale - 0.5 * (((x - mean) @ white) ** 2).sum(axis=1) for mean, white, scale in parts])

    return logs


def log_likelihood(model, points: DataFrame, column: str = "features") -> float:
    """The log-likelihood of a mixture's parameters, summed over the points."""
    logs = _log_densities(model)

    @F.pandas_udf("double")
    def density(rows: pd.Series) -> pd.Series:
        each = logs(rows)
        top = each.max(axis=1)
        return pd.Series(top + np.log(np.exp(each - top[:, None]).sum(axis=1)))

    return points.select(density(F.col(column)).alias("l")).agg(F.sum("l")).first()[0] or 0.0


def label_with(model, points: DataFrame, column: str = "features") -> DataFrame:
    """Posteriors and the most likely component (smallest index on a tie).

    Densities are compared as logarithms, so points far from every component
    still belong to the nearest one.
    """
    densities = _log_densities(model)

    @F.pandas_udf("array<double>")
    def posteriors(rows: pd.Series) -> pd.Series:
        logs = densities(rows)
        chances = np.exp(logs - logs.max(axis=1, keepdims=True))
        return pd.Series(list(chances / chances.sum(axis=1, keepdims=True)))

    scored = points.withColumn("posteriors", posteriors(F.col(column)))
    best = F.array_max(F.transform("posteriors", lambda x, i: F.struct(x.alias("x"), (-i).alias("neg_i"))))
    return scored.withColumn("regime", (-best["neg_i"]).cast("int"))
