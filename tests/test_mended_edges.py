"""Edge cases of the stored tables, exports, scores and mixtures, on rows made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.operators import  fit_results, regimes, store, strategy
from candlewick.session import run_folder


def bars(spark, days: int, batch: int = 1):
    start = dt.datetime(2025, 1, 1)
    rows = [("ABC", "1h", start + dt.timedelta(hours=h), 1.0, 2.0, 0.5, 1.5, float(h), batch, start) for h in range(24 * days)]
    return spark.createDataFrame(rows, "symbol string, bar_interval string, ts timestamp, open double, high double, low double, close double, volume double, batch_id long, received_at timestamp")


def test_mixture_labels_far_points_by_the_nearest_component(spark):
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(0, 1, (200, 2)), rng.normal(30, 2, (200, 2))])
    points = spark.createDataFrame([(v.tolist(),) for v in x], "features array<double>")
    model, _ = regimes.fit_mixture(points, 2)
    far = spark.createDataFrame([([900.0, 900.0],), ([-900.0, -800.0],)], "features array<double>")
    parts = [(np.log(w), r["mean"].toArray(), r["cov"].toArray()) for w, r in zip(model.weights, model.gaussiansDF.collect())]
    for row in regimes.label_with(model, far.unionByName(points.limit(20))).collect():
        logs = []
        for log_weight, mean, cov in parts:
            d = np.array(row["features"]) - mean
            logs.append(log_weight - 0.5 * (d @ np.linalg.solve(cov, d) + np.linalg.slogdet(2 * np.pi * cov)[1]))
        expected = np.exp(np.array(logs) - np.logaddexp(*logs))
        assert np.allclose(row["posteriors"], expected, atol=1e-9) and row["regime"] == expected.argmax()


def test_later_write_replaces_an_indicator(spark):
    table = store.feature_table(spark, f"{run_folder(spark, 'features-test')}/features")
    at = dt.datetime(2025, 1, 1)
    wide = spark.createDataFrame([("ABC", at, 1.0)], "symbol string, ts timestamp, rsi double")
    table.upsert(store.wide_to_long(wide, ["rsi"], F.lit(dt.datetime(2025, 2, 1))))
    schema = "symbol string, ts timestamp, feature_name string, feature_value double, write_id long, written_at timestamp"
    table.upsert(store.writes_as_rows(spark.createDataFrame([("ABC", at, "rsi", 2.0, 7, dt.datetime(2025, 3, 1))], schema)))
    assert [r["feature_value"] for r in table.read().collect()] == [2.0]


def test_fit_records_of_two_batches_are_merged(spark, small_dir):
    schema = spark.read.parquet(f"{small_dir}/fit_results.parquet").schema

    def record(number, metrics):
        values = {"result_id": number, "model_name": "m", "version": "1.0.0", "metrics": metrics, "created_at": dt.datetime(2025, 1, number)}
        return spark.createDataFrame([tuple(values.get(f.name) for f in schema)], schema)

    table = fit_results.record_store(spark, f"{run_folder(spark, 'fits-test')}/records")
    first = record(1, {"silhouette_score": 0.5})
    for batch in (first.unionByName(first), record(2, {"inertia": 3.0}), record(2, {"inertia": 3.0})):
        table.upsert(fit_results.numbered(batch))
    merged = fit_results.merge_records(table.read()).first()
    assert merged["metrics"] == {"silhouette_score": 0.5, "inertia": 3.0} and merged["registrations"] == 3


def test_any_number_of_parameter_rows(spark):
    rows = spark.createDataFrame([("A", 1), ("A", 2), ("B", 1)], "symbol string, ts int")
    runs = spark.range(10_001).withColumnRenamed("id", "run_id")
    assert strategy.expand_runs(rows, runs).distinct().count() == 30_003
