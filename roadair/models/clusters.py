"""Cluster cells by daily AQI profile to separate traffic-driven sites from background sites.

Uses deterministic k-means, initialised from quantile buckets of mean AQI. Each iteration
aggregates the profiles per cluster in Spark and collects only the centroids to the driver.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_size,
    avg,
    col,
    collect_list,
    count_if,
    from_json,
    lit,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from roadair.functions import geo
from roadair.functions.numeric import STDDEV_TOLERANCE
from roadair.session import materialize

HOURS = range(24)


def daily_profiles(air_hourly: DataFrame) -> DataFrame:
    """Compute mean AQI by hour of day, and its `mean_aqi`, for complete cells with all 24 hours."""
    profile = sort_array(collect_list(struct("hour", "aqi")))["aqi"]
    return (
        air_hourly.filter(geo.is_complete_cell(col("station_id")))
        .groupBy("station_id", "hour")
        .agg(avg("avg_aqi").alias("aqi"))
        .groupBy("station_id")
        .agg(profile.alias("profile"))
        .filter(array_size("profile") == len(HOURS))
        .withColumn("mean_aqi", _array_sum(col("profile")) / len(HOURS))
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each cell's `cluster`, numbered by ascending AQI, and `distance` to its centroid."""
    profiles = materialize(profiles)
    quantiles = [i / n_clusters for i in range(1, n_clusters + 1)]
    edges = profiles.agg(percentile_approx("mean_aqi", quantiles)).first()[0] or []
    assignment = sum(((col("mean_aqi") > edge).cast("int") for edge in edges), lit(0))
    centroids = {0: [0.0] * len(HOURS)}
    if edges:
        assignment, centroids = _refine_clusters(profiles, assignment, n_clusters)

    sorted_labels = sorted(
        centroids, key=lambda label: (sum(centroids[label]), centroids[label])
    )
    cluster = (array_position(lit(sorted_labels), assignment) - 1).cast("int")
    centroid = _vectors_literal([centroids[label] for label in sorted_labels])[
        col("cluster")
    ]
    return profiles.withColumn("cluster", cluster).select(
        "station_id",
        "mean_aqi",
        "cluster",
        sqrt(_squared_distance(centroid)).alias("distance"),
    )


def _refine_clusters(
    profiles: DataFrame, assignment: Column, n_clusters: int
) -> tuple[Column, dict[int, list[float]]]:
    """Run k-means until no cell is reassigned, and return the assignment and its exact centroids.

    The loop terminates because every reassignment lowers the sum of squared distances.
    """
    aggregates = [
        array(*(avg(col("profile")[hour]) for hour in HOURS)).alias("centre"),
        count_if(col("label") != col("earlier")).alias("moved"),
    ]

    def compute_centroids(
        labels: Column, previous_labels: Column
    ) -> tuple[dict[int, list[float]], int]:
        labelled = profiles.withColumns({"label": labels, "earlier": previous_labels})
        groups = labelled.groupBy("label").agg(*aggregates).collect()
        n_reassigned = sum(group.moved for group in groups)
        return {group.label: group.centre for group in groups}, n_reassigned

    centroids, _ = compute_centroids(assignment, assignment)
    while True:
        seeded_centroids = _reseed_empty_cluster(profiles, centroids, n_clusters)
        new_assignment = _nearest_centroid(seeded_centroids)["label"]
        new_centroids, n_reassigned = compute_centroids(new_assignment, assignment)
        if not n_reassigned and len(seeded_centroids) == len(centroids):
            return assignment, centroids
        assignment = new_assignment
        centroids = new_centroids


def _reseed_empty_cluster(
    profiles: DataFrame, centroids: dict[int, list[float]], n_clusters: int
) -> dict[int, list[float]]:
    """Reseed one empty cluster, if any, with the profile farthest from its nearest centroid."""
    empty_labels = sorted(set(range(n_clusters)) - set(centroids))
    if not empty_labels:
        return centroids
    distance = _nearest_centroid(centroids)["squared_distance"]
    farthest = profiles.agg(F.max(struct(distance.alias("away"), "profile"))).first()[0]
    if farthest.away < STDDEV_TOLERANCE**2:
        return centroids
    return {**centroids, empty_labels[0]: farthest.profile}


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    """Return a struct with the nearest centroid's `squared_distance` and `label`."""

    def distance_struct(label: Column, centroid: Column) -> Column:
        return struct(
            _squared_distance(centroid).alias("squared_distance"), label.alias("label")
        )

    return array_min(
        zip_with(
            lit(list(centroids)),
            _vectors_literal(list(centroids.values())),
            distance_struct,
        )
    )


def _vectors_literal(vectors: list[list[float]]) -> Column:
    return from_json(lit(json.dumps(vectors)), "array<array<double>>")


def _squared_distance(centroid: Column) -> Column:
    return _array_sum(zip_with("profile", centroid, lambda a, b: (a - b) * (a - b)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
