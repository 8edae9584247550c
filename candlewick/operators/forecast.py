"""Forecasts of whether a series closes higher on its next bar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import div, nan_to_null, series_window

#: Indicators in units of the price; models see them relative to the bar's close.
PRICE_LEVELS = ("sma_", "ema_", "bb_upper", "bb_middle", "bb_lower", "vwap", "support_", "resistance_")
PRICE_SIZES = ("macd", "macd_signal", "macd_histogram", "atr", "price_range", "body_size", "upper_shadow", "lower_shadow")
#: Scaled inputs further out than this many deviations count as this far.
FARTHEST = 8.0
PENALTY = 0.01


def with_outcomes(bars: DataFrame) -> DataFrame:
    """Bars with a close, each with ``up``, ``part`` and ``learned``.

    ``up`` tells whether the symbol's next bar closes higher. The first four
    fifths of a series are for training; a bar is learned from if the next one
    is a training bar too, so no outcome looks past the split.
    """
    series = series_window()
    place, n = F.row_number().over(series), F.count("*").over(Window.partitionBy("symbol"))
    last = F.floor(n * 4 / 5)
    return bars.where(nan_to_null("close").isNotNull()).select(
        "*",
        (F.lead("close").over(series) > F.col("close")).alias("up"),
        F.when(place <= last, "train").otherwise("test").alias("part"),
        (place < last).alias("learned"),
    )


def _relative(name: str) -> Column:
    value = F.col(name).cast("double")
    if name in PRICE_SIZES:
        value = div(value, "close")
    elif name.startswith(PRICE_LEVELS) and "cross" not in name:
        value = div(value, "close") - 1
    return nan_to_null(value)


def forecast_up(bars: DataFrame, inputs: Sequence[str], folder: str) -> DataFrame:
    """Add ``probability_up`` from a logistic regression on the learned bars of all symbols.

    ``bars`` come from :func:`with_outcomes` and are read several times, so they
    should be stored. Missing inputs count as average. Model, scales and log
    losses are written to ``folder``. If all learned bars end alike there is no
    model, and the forecast is their share of rises, or 0.5 without any.
    """
    spark = bars.sparkSession
    known = bars.where("learned")
    counts = known.agg(F.count("up").alias("n"), F.count_if("up").alias("ups")).first()
    share = counts["ups"] / counts["n"] if counts["n"] else 0.5
    if 0 < share < 1:
        stats = known.agg(*(f(_relative(c)).alias(f"{f.__name__} {c}") for c in inputs for f in (F.avg, F.stddev_pop))).first()
        scales = [(c, stats[f"avg {c}"], stats[f"stddev_pop {c}"]) for c in inputs]
        scales = [(c, mean, size) for c, mean, size in scales if size and size < float("inf")]
        spark.createDataFrame(scales, "input string, mean double, deviation double").write.parquet(f"{folder}/scales")
        scaled = [F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), F.coalesce((_relative(c) - mean) / size, F.lit(0.0)))) for c, mean, size in scales]
        ready = bars.withColumn("_inputs", array_to_vector(F.array(*scaled).cast("array<double>"))).withColumn("_up", F.col("up").cast("double"))
        fitting = LogisticRegression(featuresCol="_inputs", labelCol="_up", probabilityCol="_chances", regParam=PENALTY, standardization=False, maxIter=100)
        model = fitting.fit(ready.where("learned"))
        model.write().save(f"{folder}/model")
        forecast = model.transform(ready).select(*bars.columns, vector_to_array("_chances")[1].alias("probability_up"))
    else:
        forecast = bars.withColumn("probability_up", F.lit(float(share)))
    right = F.when(F.col("up"), F.col("probability_up")).otherwise(1 - F.col("probability_up"))
    judged = forecast.where("up is not null and (learned or part = 'test')")
    losses = judged.groupBy("part").agg(F.count("*").alias("bars"), F.avg(-F.log(F.greatest(right, F.lit(1e-15)))).alias("log_loss"))
    losses.write.parquet(f"{folder}/losses")
    return forecast
