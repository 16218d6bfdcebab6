"""Cluster tickers by their price behaviour relative to the moving average."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.functions.crossing import HOLD, Average
from crossline.models.holdout import with_feature_vector
from crossline.operators.averages import with_averages
from crossline.operators.bars import build_bar_series
from crossline.settings import PERIOD
from crossline.sources.workspace import stage

FEATURES = ("alert_share", "above_share", "still_share")

_MAX_INIT_ATTEMPTS = 10


def behaviour(bars: DataFrame, period: int = PERIOD, min_bars: int = 20) -> DataFrame:
    """Compute per-ticker fractions of bars that raise an alert, close above the average, or close unchanged."""
    average = Average(period)
    conditions = (
        average.status != HOLD,
        average.gap > 0,
        F.col("units") == F.col("previous_units"),
    )
    fractions = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(FEATURES, conditions)
    ]
    return (
        with_averages(build_bar_series(bars), [average])
        .frame.groupBy("ticker")
        .agg(F.count("*").alias("bar_count"), *fractions)
        .where(F.col("bar_count") >= min_bars)
        .drop("bar_count")
    )


def cluster_tickers(ticker_features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add ``cluster_no`` by running k-means on the unscaled :data:`FEATURES`.

    If there are at most ``num_clusters`` distinct points, each point gets its own cluster.
    """
    tickers = stage(ticker_features, "behaviour")
    points = stage(tickers.groupBy(*FEATURES).count(), "points")
    sample_points = sorted(points.select(*FEATURES).take(num_clusters + 1))
    if len(sample_points) <= num_clusters:
        centroids = F.array(*[F.lit(list(point)) for point in sample_points]).cast(
            "array<array<double>>"
        )
        position = F.array_position(centroids, F.array(*FEATURES))
        return tickers.withColumn("cluster_no", (position - 1).cast("int"))
    model = _fit_without_empty_clusters(
        with_feature_vector(points, FEATURES), num_clusters
    )
    return model.transform(with_feature_vector(tickers, FEATURES)).drop("features")


def _fit_without_empty_clusters(points: DataFrame, num_clusters: int) -> KMeansModel:
    k_means = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster_no",
        maxIter=100,
        tol=1e-5,
    )
    for seed in range(_MAX_INIT_ATTEMPTS):
        model = k_means.setSeed(seed).fit(points)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"no start out of {_MAX_INIT_ATTEMPTS} gave {num_clusters} non-empty clusters"
    )
