"""Segment active users by their distribution of actions, using k-means."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.plans.reports import count_by_action
from logmill.sources.scratch import materialize

# Convergence tolerance: the maximum distance between a centroid and the mean of its cluster.
_TOLERANCE = 0.002
_MAX_ITERATIONS = 300

Point = Sequence[float]


class Segmentation(NamedTuple):
    """``users`` has (user_id, activity_count, segment, distance) and ``centres`` has each
    segment's mean ``share`` of each ``action``."""

    users: DataFrame
    centres: DataFrame


def segment_users(
    logs: DataFrame,
    num_segments: int = 4,
    num_actions: int = 10,
    min_logs: int = 20,
    seed: int = 42,
) -> Segmentation:
    """Cluster users with at least ``min_logs`` rows by their shares of the top ``num_actions`` actions.

    No segment is empty as long as there are at least ``num_segments`` distinct profiles.
    """
    top_actions = [row.action for row in count_by_action(logs).take(num_actions)]
    shares = [
        F.count_if(F.col("action") == action) / F.count("*") for action in top_actions
    ]
    profiles = materialize(
        logs.groupBy("user_id")
        .agg(
            F.count("*").alias("activity_count"),
            _to_array_literal(shares).alias("profile"),
        )
        .filter(F.col("activity_count") >= min_logs),
        "profiles",
    )
    centroids: list[Point] = [[]]
    if not profiles.isEmpty():
        kmeans = KMeans(
            k=num_segments, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS, seed=seed
        )
        model = kmeans.fit(
            profiles.select(array_to_vector(F.col("profile")).alias("features"))
        )
        fitted_centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        centroids = _refine_centroids(profiles, fitted_centroids, num_segments)
    assignments = _assign_clusters(profiles, centroids)
    action_shares = F.map_from_arrays(
        F.lit(top_actions).cast("array<string>"), "profile"
    )
    return Segmentation(
        assignments.select("user_id", "activity_count", "segment", "distance"),
        assignments.select("segment", F.explode(action_shares).alias("action", "share"))
        .groupBy("segment", "action")
        .agg(F.avg("share").alias("share")),
    )


def _refine_centroids(
    profiles: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Run Lloyd's algorithm until the centroids converge and no segment is empty.

    MLlib guarantees neither. One iteration usually confirms its result; an empty segment is
    reseeded with the user farthest from their nearest centroid.
    """
    mean_profile = _to_array_literal(
        [F.avg(F.col("profile")[axis]) for axis in range(len(centroids[0]))]
    )
    for _ in range(_MAX_ITERATIONS):
        clusters = sorted(
            _assign_clusters(profiles, centroids)
            .groupBy("segment")
            .agg(
                mean_profile.alias("mean"),
                F.max(F.struct("distance", "profile")).alias("farthest"),
                (F.min("profile") != F.max("profile")).alias("varied"),
            )
            .take(num_segments)
        )
        new_centroids = [row.mean for row in clusters]
        outliers = [row.farthest for row in clusters if row.varied]
        if len(clusters) < num_segments and outliers:
            new_centroids.append(max(outliers).profile)
        elif (
            len(clusters) == len(centroids)
            and max(map(math.dist, centroids, new_centroids)) <= _TOLERANCE
        ):
            return centroids
        centroids = new_centroids
    raise RuntimeError(f"The segments did not settle in {_MAX_ITERATIONS} steps")


def _assign_clusters(profiles: DataFrame, centroids: list[Point]) -> DataFrame:
    def euclidean_distance(centroid: Point) -> Column:
        squared_diffs = F.zip_with(
            "profile", _to_array_literal(centroid), lambda a, b: (a - b) * (a - b)
        )
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    candidates = [
        F.struct(
            euclidean_distance(centroid).alias("distance"),
            F.lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(centroids)
    ]
    nearest_df = profiles.withColumn("_nearest", F.array_min(F.array(*candidates)))
    return nearest_df.select(*profiles.columns, "_nearest.*")


def _to_array_literal(values: Sequence[Column | float]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<double>")
