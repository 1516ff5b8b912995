"""K-means clustering of pickup zones by hourly demand profile."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    expr,
    struct,
    transform,
)

from meterhouse.functions.clock import DateRange
from meterhouse.models.demand import reported
from meterhouse.sources.scratch import materialize

HOURS = range(24)
_MAX_ITERATIONS = 300
# Splitting a cluster adds a centroid this fraction of the way from its centroid to its farthest profile.
_SPLIT_STEP = 0.01


def _hourly_array(template: str) -> Column:
    """Build an array column by evaluating the SQL template for each ``{hour}`` of the day."""
    return expr(f"array({', '.join(template.format(hour=hour) for hour in HOURS)})")


def build_hourly_profiles(
    trips: DataFrame, window: DateRange, min_trips: int
) -> DataFrame:
    """Return the trip count, peak hour and 24 hourly shares of each zone with at least ``min_trips`` pickups."""
    return (
        reported(trips, window)
        .groupBy("pickup_location_id", "pickup_hour")
        .count()
        .groupBy("pickup_location_id")
        .agg(
            F.sum("count").alias("trip_count"),
            _hourly_array("sum(if(pickup_hour = {hour}, count, 0))").alias("by_hour"),
        )
        .where(col("trip_count") >= min_trips)
        .select(
            "pickup_location_id",
            "trip_count",
            (array_position("by_hour", array_max("by_hour")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("by_hour", lambda count: count / col("trip_count")).alias(
                "profile"
            ),
        )
    )


def cluster_zones(
    trips: DataFrame, window: DateRange, num_clusters: int = 4, min_trips: int = 25
) -> DataFrame:
    """Group the zones into ``num_clusters`` clusters, numbered in order of their minimum zone id.

    Each iteration runs one aggregation and collects only one row per cluster. Initialization is deterministic:
    while there are too few clusters, the one with the largest sum of squared distances is bisected. As a result,
    reruns give the same clusters, no cluster stays empty, and a single outlier doesn't get its own cluster.
    """
    profiles = materialize(build_hourly_profiles(trips, window, min_trips), "profiles")
    centroids = [[1 / len(HOURS) for _ in HOURS]]
    for _ in range(_MAX_ITERATIONS):
        assignments = _assign_nearest_cluster(profiles, centroids)
        clusters = _collect_cluster_stats(assignments)
        previous_centroids = centroids
        centroids = [cluster.centre for cluster in clusters]
        divisible = [cluster for cluster in clusters if cluster.is_divisible]
        if len(clusters) < num_clusters and divisible:
            to_split = max(divisible, key=lambda cluster: cluster.spread)
            centroids.append(
                [
                    mean + _SPLIT_STEP * (x - mean)
                    for mean, x in zip(to_split.centre, to_split.farthest)
                ]
            )
        if centroids == previous_centroids:
            return assignments.drop("profile")
    raise RuntimeError(f"zone types didn't settle in {_MAX_ITERATIONS} steps")


def _assign_nearest_cluster(
    profiles: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    """Add the 1-based index of the nearest centroid as ``cluster`` and the distance to it as ``centre_distance``."""
    nearest = f"""array_min(transform(
        from_json('{json.dumps(centroids)}', 'array<array<double>>'),
        (centre, place) -> struct(
            aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, term) -> sum + term) AS squares,
            place + 1 AS cluster)))"""
    return profiles.withColumn("nearest", expr(nearest)).selectExpr(
        *profiles.columns, "nearest.cluster", "sqrt(nearest.squares) AS centre_distance"
    )


def _collect_cluster_stats(assignments: DataFrame) -> list[Row]:
    """Collect cluster statistics, sorted by minimum zone id. Rounding makes them independent of summation order."""
    stats = assignments.groupBy("cluster").agg(
        F.min("pickup_location_id").alias("least_zone"),
        _hourly_array("round(avg(profile[{hour}]), 12)").alias("centre"),
        F.round(F.sum(F.pow("centre_distance", 2)), 12).alias("spread"),
        F.max(struct("centre_distance", "profile"))["profile"].alias("farthest"),
        (F.min("profile") != F.max("profile")).alias("is_divisible"),
    )
    return sorted(stats.collect(), key=lambda cluster: cluster.least_zone)
