"""Feature preparation jobs and the jobs that consume rule-based labels.

The indicator table feeds every model job. It is computed once per job and
checkpointed to the shared folder: the schema decision (which columns are at
least half non-null) reads it, and the later stages reuse it without
recomputing the recurrences.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import BAR_VALUES
from candlewick.operators import clusters as C
from candlewick.operators import feature_prep as FP
from candlewick.operators import features as FE
from candlewick.operators import regimes as R
from candlewick.operators import strategy as ST
from candlewick.plans.common import hourly_bars
from candlewick.plans.strategy import signal_pattern
from candlewick.session import ship_code, state_root


@dataclass
class FeatureSet:
    indicators: DataFrame
    kept: list
    dense: DataFrame


@dataclass
class Scaled:
    columns: list
    rows: DataFrame

    def points(self) -> DataFrame:
        return FP.points(self.rows, self.columns, carry=("label",))


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indicator of every hourly bar, computed once and checkpointed."""
    ship_code(spark)
    state_root(spark)
    return FE.all_indicators(hourly_bars(spark, data_dir)).checkpoint(eager=True)


def feature_set(spark: SparkSession, data_dir: str) -> FeatureSet:
    indicators = indicator_table(spark, data_dir)
    kept = FP.kept_feature_columns(indicators)
    dense = indicators.dropna(subset=kept).select(
        "symbol",
        "ts",
        *[F.col(c).cast("double").alias(c) for c in kept],
        FP.stand_in_label().alias("label"),
        F.col("ret").alias("raw_ret"),
        F.col("volatility").alias("raw_volatility"),
    )
    return FeatureSet(indicators, kept, dense)


def scaled(fs: FeatureSet, groups=FP.CLUSTER_GROUPS) -> Scaled:
    cols = FP.group_columns(fs.kept, groups)
    stats = FP.feature_stats(fs.dense, cols)
    return Scaled(cols, FP.standardise(fs.dense, cols, stats))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense feature matrix as a long table of (symbol, ts, feature, value)."""
    fs = feature_set(spark, data_dir)
    return FP.to_long(fs.dense.select("symbol", "ts", *fs.kept), fs.kept)


def standardize_features(spark: SparkSession, data_dir: str, groups=FP.CLUSTER_GROUPS) -> DataFrame:
    """Chosen feature groups standardised per symbol, long, with the statistics used."""
    sc = scaled(feature_set(spark, data_dir), groups)
    return FP.standardised_long(sc.rows, sc.columns)


def cluster_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol silhouette and Calinski-Harabasz score of the rule-based labels."""
    pts = C.with_point_ids(scaled(feature_set(spark, data_dir)).points()).withColumn(
        "labels", F.array("label")
    )
    sil = C.silhouette(pts, F.col("symbol"))
    ch = C.calinski_harabasz(pts, F.col("symbol"))
    return sil.join(ch, ["grp", "fit"]).select(
        F.col("grp").alias("symbol"), "points", "labels", "silhouette", "calinski_harabasz"
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule-based label and feature: size, share, mean, deviation, min, max."""
    sc = scaled(feature_set(spark, data_dir))
    long = sc.rows.select("symbol", "ts", "label", *sc.columns).unpivot(
        ["symbol", "ts", "label"], sc.columns, "feature", "value"
    )
    return C.cluster_profile(long)


def regime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stand-in regime and regime feature: size, share, mean, deviation, min, max.

    The same statistics as the cluster profile, over the regime feature groups,
    so a regime can be read off the features that characterise it.
    """
    sc = regime_rows(spark, data_dir)
    long = sc.rows.select("symbol", "ts", "label", *sc.columns).unpivot(
        ["symbol", "ts", "label"], sc.columns, "feature", "value"
    )
    return C.cluster_profile(long).withColumnRenamed("cluster", "regime")


def regime_rows(spark: SparkSession, data_dir: str) -> Scaled:
    return scaled(feature_set(spark, data_dir), FP.REGIME_GROUPS)


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-normalised transitions between consecutive rule-based regime labels."""
    return R.transitions(regime_rows(spark, data_dir).rows.select("symbol", "ts", F.col("label").alias("regime")))


def regime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, size and share of each rule-based regime from raw returns and volatility."""
    rows = regime_rows(spark, data_dir).rows
    return R.summary(rows.select(F.col("label").alias("regime"), "raw_ret", "raw_volatility"))


def regime_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars that survived feature preparation, with their regime label."""
    labels = regime_rows(spark, data_dir).rows.select("symbol", "ts", F.col("label").alias("regime"))
    bars = hourly_bars(spark, data_dir)
    return bars.join(labels, ["symbol", "ts"], "inner").select("symbol", "ts", *BAR_VALUES, "regime")


def _regime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = regime_rows(spark, data_dir).rows
    labels = rows.select("symbol", "ts", F.col("label").alias("regime"))
    types = R.summary(rows.select(F.col("label").alias("regime"), "raw_ret", "raw_volatility"))
    return labels.join(types.select("regime", "regime_type"), "regime", "left")


def signal_regime(spark: SparkSession, data_dir: str, bull: str = "bull", bear: str = "bear") -> DataFrame:
    """Regime strategy signal per hourly bar: long in bull, short in bear regimes."""
    typed = _regime_types(spark, data_dir)
    bars = hourly_bars(spark, data_dir).select("symbol", "ts")
    df = bars.join(typed.select("symbol", "ts", "regime_type"), ["symbol", "ts"], "left")
    return df.select("symbol", "ts", "regime_type", R.regime_signal(F.col("regime_type"), bull, bear).alias("signal"))


def signal_cluster(spark: SparkSession, data_dir: str, buy: int = 0, sell: int = 1) -> DataFrame:
    """Cluster strategy signal per hourly bar: long in the buy, short in the sell cluster."""
    labels = scaled(feature_set(spark, data_dir)).rows.select("symbol", "ts", F.col("label").alias("cluster"))
    bars = hourly_bars(spark, data_dir).select("symbol", "ts")
    df = bars.join(labels, ["symbol", "ts"], "left")
    signal = F.when(F.col("cluster") == buy, 1).when(F.col("cluster") == sell, -1).otherwise(0)
    return df.select("symbol", "ts", "cluster", signal.alias("signal"))


def signal_combined(
    spark: SparkSession, data_dir: str, weights=(0.4, 0.4, 0.2), threshold: float = 0.3
) -> DataFrame:
    """Weighted sum of the pattern, regime and cluster signals against a threshold."""
    p = signal_pattern(spark, data_dir).select("symbol", "ts", F.col("signal").alias("_p"))
    r = signal_regime(spark, data_dir).select("symbol", "ts", F.col("signal").alias("_r"))
    c = signal_cluster(spark, data_dir).select("symbol", "ts", F.col("signal").alias("_c"))
    df = p.join(r, ["symbol", "ts"]).join(c, ["symbol", "ts"])
    score = weights[0] * F.col("_p") + weights[1] * F.col("_r") + weights[2] * F.col("_c")
    return df.select(
        "symbol",
        "ts",
        score.alias("score"),
        ST.threshold_signal(score, threshold, -threshold, inclusive=False).alias("signal"),
    )
