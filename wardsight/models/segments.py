"""Segmentation of hospitals into peer groups by size, price level and anomaly rate."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, inline, lit, struct

from wardsight.functions.draws import DEFAULT_SEED
from wardsight.workspace import create_snapshot

_FEATURES = {"size": "ln(n_rows)", "price": "mean_log_amount", "rate": "anomaly_rate"}
_CENTROID_TOLERANCE = 0.01


def cluster_hospitals(
    scored_bills: DataFrame, n_segments: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster the hospitals in scored bills using k-means on three standardized features.

    Returns each hospital's ``n_rows, mean_log_amount, anomaly_rate``, its ``segment`` and its
    ``distance`` from the segment's centroid, which shows how atypical it is among its peers.
    """
    # Clamp the mean so it is exact for equal amounts; scaling would amplify floating-point error.
    mean_log_sql = "least(greatest(avg(ln(amount)), ln(min(amount))), ln(max(amount)))"
    profiles = (
        scored_bills.filter("amount > 0 AND hospital IS NOT NULL")
        .groupBy("hospital")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"{mean_log_sql} AS mean_log_amount"),
            F.expr("count_if(is_anomaly) / count(*) AS anomaly_rate"),
        )
    )
    points = _standardize_features(profiles)
    k = len(points.select(*_FEATURES).distinct().take(n_segments))
    if k < 2:
        return points.selectExpr(*profiles.columns, "0 AS segment", "0D AS distance")
    features = points.withColumn("features", array_to_vector(array(*_FEATURES)))
    initial_centroids = (
        KMeans(k=k, seed=seed, tol=_CENTROID_TOLERANCE).fit(features).clusterCenters()
    )
    assignments = run_kmeans(
        points, [centroid.tolist() for centroid in initial_centroids], k
    )
    return assignments.select(*profiles.columns, "segment", "distance")


def _standardize_features(profiles: DataFrame) -> DataFrame:
    """Add the features, scaled to zero mean and unit variance. Constant features are set to 0."""
    stat_exprs = {
        name: F.expr(
            f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
        )
        for name, expr in _FEATURES.items()
    }
    snapshot = create_snapshot(profiles, **stat_exprs)
    return snapshot.rows.withColumns(
        {
            name: (
                (F.expr(_FEATURES[name]) - mean) / stddev if has_variance else lit(0.0)
            )
            for name, (mean, stddev, has_variance) in snapshot.measures.items()
        }
    )


def run_kmeans(
    points: DataFrame, centroids: list[list[float]], n_segments: int
) -> DataFrame:
    """Run Lloyd's algorithm from ``centroids`` to convergence, adding ``segment`` and ``distance``.

    An empty segment is reinitialized at the point farthest from its assigned centroid. Each
    iteration reduces the sum of squared distances, so the loop terminates with no empty segments.
    """
    while True:
        candidates = (
            struct(_distance_to_centroid(c), lit(i).alias("segment"))
            for i, c in enumerate(centroids)
        )
        assignments = points.select("*", inline(array(array_min(array(*candidates)))))
        segment_stats = sorted(
            assignments.groupBy("segment")
            .agg(array(*map(avg, _FEATURES)), F.max(array("distance", *_FEATURES)))
            .collect()
        )
        means = [mean for _, mean, _ in segment_stats]
        if len(means) < n_segments:
            distance, *farthest_point = max(
                farthest for _, _, farthest in segment_stats
            )
            if not distance:
                raise ValueError(f"there are fewer than {n_segments} distinct points")
            means.append(farthest_point)
        elif max(map(math.dist, centroids, means)) <= _CENTROID_TOLERANCE:
            return assignments.withColumn(
                "distance", array(*map(_distance_to_centroid, means))[col("segment")]
            )
        centroids = means


def _distance_to_centroid(centre: list[float]) -> Column:
    sum_squares_sql = " + ".join(
        f"pow({name} - ({value}D), 2)" for name, value in zip(_FEATURES, centre)
    )
    return F.expr(f"sqrt({sum_squares_sql}) AS distance")
