"""Vehicle activity inferred from trips: overlaps, sessions, breaks and derived status events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.trips import trip_key
from meterhouse.models import activity
from meterhouse.models.conform import (
    TIME_COLUMNS,
    ZONE_COLUMNS,
    deduplicate_by_trip_key,
)
from meterhouse.queries.inputs import Inputs
from meterhouse.settings import DEFAULTS, Settings
from meterhouse.sources.raw import DISPATCHED_FLEETS


def fleet_candidate_trips(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    percent: int = 6,
    vehicles: int = 420,
) -> DataFrame:
    """Sample plausible yellow trips deterministically by key hash and assign them to vehicle buckets."""
    records = (
        Inputs(spark, source_dir)
        .records(settings.window, DISPATCHED_FLEETS)
        .withColumn("trip_key", trip_key())
    )
    sampled_records = records.where(activity.is_in_sample(percent))
    trips = deduplicate_by_trip_key(
        sampled_records, [*TIME_COLUMNS, *ZONE_COLUMNS, "trip_distance", "total_amount"]
    )
    return activity.bucket_candidates(trips, settings.window, vehicles)


def overlap_removal(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop fleet trips that start before the vehicle's previous trip has ended."""
    return activity.drop_overlaps(
        Inputs(spark, source_dir).fleet_trips(
            "vehicle_id", candidates_of=settings.window
        )
    )


def overlap_removal_strict(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag each fleet trip as kept or blocked so that a vehicle's kept trips never overlap."""
    return activity.resolve_overlaps(
        Inputs(spark, source_dir).fleet_trips(
            "vehicle_id", candidates_of=settings.window
        )
    )


def shift_sessionize(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize each vehicle's trips, starting a new session after a long idle gap."""
    return activity.sessionize(
        Inputs(spark, source_dir).fleet_trips(
            "vehicle_id", candidates_of=settings.window
        )
    )


def interval_containment_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each trip to the shifts whose interval contains it, and compare with the shift dispatch recorded."""
    inputs = Inputs(spark, source_dir)
    return activity.match_trips_to_shifts(
        inputs.fleet_trips("vehicle_id", "shift_id"), inputs["driver_shift"]
    )


def break_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect breaks as long gaps between consecutive trips in a shift."""
    return activity.find_breaks(
        Inputs(spark, source_dir).fleet_trips("shift_id", "dropoff_location_id")
    )


def status_event_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive status events from shifts and their trips, as a fallback for missing telematics data."""
    inputs = Inputs(spark, source_dir)
    return activity.derive_status_events(
        inputs["driver_shift"], inputs.fleet_trips("shift_id", *ZONE_COLUMNS)
    )


def sequential_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign deterministic, gapless sequential IDs to the fleet's trips."""
    return activity.assign_trip_ids(
        Inputs(spark, source_dir).fleet_trips("vehicle_id").drop("dropoff_datetime")
    )
