"""Cluster devices by their daily temperature profile (k-means).

MLlib's k-means is initialised from random rows, so its clusters depend on the partitioning.
Here Lloyd's algorithm is initialised from each device's peak temperature hour. That is
deterministic, and no iteration can worsen the fit. Each iteration is one aggregation without a wide
shuffle, and only the centroids are collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    from_json,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from sensorlake.operators.selection import filter_plausible_temperature
from sensorlake.sources.scratch import materialize

HOURS_PER_DAY = 24

Centroids = dict[int, np.ndarray]

# Squared distances below this are floating-point error between identical profiles.
_EPSILON = 1e-18


def cluster_daily_profiles(
    readings: DataFrame, num_clusters: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Return each device's `cluster_id` and the `distance` from its profile to that centroid.

    Iterates until the fraction of devices that would change cluster is at most `tolerance`.
    """
    profiles_df = materialize(compute_daily_profiles(readings))
    peak_hour = array_position("profile", array_max("profile")) - 1
    assignment = (peak_hour * num_clusters / HOURS_PER_DAY).cast("int")
    centroids, _ = _run_kmeans_step(profiles_df, assignment, assignment)
    while centroids:
        candidates = _reseed_empty_cluster(profiles_df, centroids, num_clusters)
        next_assignment = _find_nearest_centroid(candidates).cluster_id
        next_centroids, reassigned_ratio = _run_kmeans_step(
            profiles_df, next_assignment, assignment
        )
        if reassigned_ratio <= tolerance and len(candidates) == len(centroids):
            break
        assignment, centroids = next_assignment, next_centroids

    centroid_matrix = _matrix_literal(
        [centroids.get(i, np.zeros(HOURS_PER_DAY)) for i in range(num_clusters)]
    )
    distance = sqrt(_squared_distance(get(centroid_matrix, "cluster_id")))
    assigned_df = profiles_df.withColumn("cluster_id", assignment)
    return assigned_df.select("device_id", "cluster_id", distance.alias("distance"))


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return the mean-centred hourly temperatures of each device with data for all 24 hours."""
    return (
        filter_plausible_temperature(readings)
        .groupBy("device_id", F.hour("event_ts").alias("hour"))
        .agg(avg("temperature").alias("mean"))
        .groupBy("device_id")
        .agg(
            sort_array(collect_list(struct("hour", "mean"))).alias("hours"),
            avg("mean").alias("level"),
        )
        .where(size("hours") == HOURS_PER_DAY)
        .select(
            "device_id",
            transform("hours.mean", lambda mean: mean - col("level")).alias("profile"),
        )
    )


def _run_kmeans_step(
    profiles_df: DataFrame, assignment: Column, prev_assignment: Column
) -> tuple[Centroids, float]:
    """Return the centroids of the non-empty clusters and the fraction of devices reassigned."""
    means = expr(
        "array("
        + ", ".join(f"avg(profile[{hour}])" for hour in range(HOURS_PER_DAY))
        + ")"
    )
    clusters = (
        profiles_df.withColumns({"cluster_id": assignment, "previous": prev_assignment})
        .groupBy("cluster_id")
        .agg(
            means.alias("centre"),
            count("*").alias("devices"),
            count_if(col("cluster_id") != col("previous")).alias("moved"),
        )
        .collect()
    )
    reassigned_ratio = sum(row.moved for row in clusters) / max(
        1, sum(row.devices for row in clusters)
    )
    return {row.cluster_id: np.array(row.centre) for row in clusters}, reassigned_ratio


def _reseed_empty_cluster(
    profiles_df: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed one empty cluster, if any, with the profile farthest from its nearest centroid."""
    empty_ids = [
        cluster_id for cluster_id in range(num_clusters) if cluster_id not in centroids
    ]
    if not empty_ids:
        return centroids
    scored_profile = struct(
        _find_nearest_centroid(centroids).squared.alias("squared"), "profile"
    )
    farthest = profiles_df.agg(F.max(scored_profile)).first()[0]
    return (
        centroids | {empty_ids[0]: np.array(farthest.profile)}
        if farthest.squared > _EPSILON
        else centroids
    )


def _find_nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the nearest centroid's `squared` distance and `cluster_id`."""

    def score_centroid(cluster_id: Column, centroid: Column) -> Column:
        return struct(
            _squared_distance(centroid).alias("squared"), cluster_id.alias("cluster_id")
        )

    cluster_ids = lit(list(centroids))
    vectors = _matrix_literal(list(centroids.values()))
    return array_min(zip_with(cluster_ids, vectors, score_centroid))


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _matrix_literal(vectors: list[np.ndarray]) -> Column:
    return from_json(lit(str(np.array(vectors).tolist())), "array<array<double>>")
