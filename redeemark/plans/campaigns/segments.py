"""Behavioural user segmentation with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemark.operators.folds import SCORING_FOLD, Fold
from redeemark.operators.joins import lookup
from redeemark.operators.profiles import extract_activity, build_user_profile
from redeemark.plans.features.inputs import history
from redeemark.sources.tables import publish_version
from redeemark.sources.workspace import new_temp_path, materialize

SEGMENT_FEATURES = ("count_merchant", "buy_use_coupon", "buy_total", "coupon_received")


def user_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    count: int = 8,
    fold: Fold = SCORING_FOLD,
) -> DataFrame:
    """Cluster users by purchase and coupon behaviour, and write each segment's size and centroid."""
    profiles = build_user_profile(extract_activity(history(spark, data_dir, [fold])))
    user_features = materialize(
        profiles.select(
            "user_id", *(F.log1p(name).alias(name) for name in SEGMENT_FEATURES)
        )
    )
    points = user_features.groupBy(*SEGMENT_FEATURES).agg(
        F.count("*").alias("users"), F.min("user_id").alias("first_user")
    )
    points = cluster_points(materialize(points), count)

    # An unpartitioned window is safe here, because there is only one row per segment.
    size_rank = F.row_number().over(Window.orderBy(F.desc("users"), "first_user"))
    path = f"{out_dir or new_temp_path(spark, 'segments')}/user_segments"
    segments = publish_version(
        _compute_centroids(points).withColumn("segment", size_rank), path
    )
    assignments = points.join(segments, "cluster").select(
        *SEGMENT_FEATURES,
        "segment",
        _squared_distance_to_centroid().alias("squared_distance"),
    )
    return lookup(user_features, assignments, SEGMENT_FEATURES).drop(*SEGMENT_FEATURES)


def cluster_points(points: DataFrame, count: int) -> DataFrame:
    """Assign distinct points, weighted by ``users``, to ``count`` non-empty clusters.

    If there are at most ``count`` points, each gets its own cluster.
    """
    if points.count() <= count:
        return points.withColumn(
            "cluster", F.row_number().over(Window.orderBy("first_user"))
        )
    vectors = VectorAssembler(
        inputCols=list(SEGMENT_FEATURES), outputCol="features"
    ).transform(points)
    model = KMeans(
        k=count, weightCol="users", predictionCol="cluster", maxIter=100, seed=0
    ).fit(vectors)
    return fill_empty_clusters(
        materialize(model.transform(vectors).drop("features")), count
    )


def fill_empty_clusters(points: DataFrame, count: int) -> DataFrame:
    """Reseed each cluster that k-means left empty with the point farthest from its own centroid."""
    non_empty_clusters = {
        row.cluster for row in points.select("cluster").distinct().collect()
    }
    for empty_cluster in sorted(set(range(count)) - non_empty_clusters):
        with_centroids = points.join(
            _compute_centroids(points).drop("users", "first_user"), "cluster"
        )
        is_farthest = (
            F.col("first_user")
            == with_centroids.agg(
                F.max_by("first_user", _squared_distance_to_centroid())
            ).first()[0]
        )
        points = points.withColumn(
            "cluster", F.when(is_farthest, empty_cluster).otherwise(F.col("cluster"))
        )
    return points


def _compute_centroids(points: DataFrame) -> DataFrame:
    means = (
        (F.sum(F.col(name) * F.col("users")) / F.sum("users")).alias(f"mean_log_{name}")
        for name in SEGMENT_FEATURES
    )
    return points.groupBy("cluster").agg(
        F.sum("users").alias("users"), F.min("first_user").alias("first_user"), *means
    )


def _squared_distance_to_centroid() -> Column:
    return sum(
        (F.col(name) - F.col(f"mean_log_{name}")) ** 2 for name in SEGMENT_FEATURES
    )
