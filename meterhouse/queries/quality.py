"""Recurring data quality reports on the raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit

from meterhouse.functions.clock import format_timestamp_micros
from meterhouse.functions.trips import trip_key
from meterhouse.operators.stacking import union_all, union_with_label
from meterhouse.quality import assertions, profile, source_checks
from meterhouse.quality.join_evidence import profile_join
from meterhouse.quality.rules import orphans, find_duplicate_keys
from meterhouse.quality.versions import find_version_gaps_and_overlaps
from meterhouse.queries.inputs import Inputs
from meterhouse.queries.status import int_shift_occupancy
from meterhouse.sources.lookups import (
    LEASE_TYPES,
    PAYMENT_TYPES,
    RATE_CODES,
    STATUS_CODES,
)
from meterhouse.sources.raw import FLEETS, trip_table

TRIP_TABLES = tuple(map(trip_table, FLEETS))

# Table name -> (not-null columns, accepted values by column).
COLUMN_RULES = {
    "yellow_tripdata": (
        ["vendorid", "total_amount"],
        {"payment_type": PAYMENT_TYPES, "ratecodeid": RATE_CODES},
    ),
    "green_tripdata": (
        ["vendorid", "total_amount"],
        {"payment_type": PAYMENT_TYPES, "ratecodeid": RATE_CODES},
    ),
    "driver_shift": (["shift_end_ts"], {}),
    "driver_status_event": (["status_code"], {"status_code": STATUS_CODES}),
    "fleet_driver": ([], {"lease_type": LEASE_TYPES}),
}

# Foreign keys: (child table, child column, parent table, parent column). The parent "trips" covers both fleets.
RELATIONSHIPS = (
    *((table, "pulocationid", "zone_master", "location_id") for table in TRIP_TABLES),
    *((table, "dolocationid", "zone_master", "location_id") for table in TRIP_TABLES),
    *((table, "vendorid", "vendor_master", "vendor_id") for table in TRIP_TABLES),
    ("trip_assignment", "trip_key", "trips", "trip_key"),
    ("trip_assignment", "shift_id", "driver_shift", "shift_id"),
    ("driver_status_event", "shift_id", "driver_shift", "shift_id"),
    ("driver_shift", "driver_id", "fleet_driver", "driver_id"),
    ("driver_shift", "vehicle_id", "fleet_vehicle", "vehicle_id"),
    ("maintenance_event", "vehicle_id", "fleet_vehicle", "vehicle_id"),
)

# Joins that analysts are likely to try: (left table, right table, left join key, right join key).
MONITORED_JOINS = {
    "trip_zone": ("yellow_tripdata", "zone_master", "pulocationid", "location_id"),
    "trip_vendor": ("yellow_tripdata", "vendor_master", "vendorid", "vendor_id"),
    "event_assignment": (
        "driver_status_event",
        "trip_assignment",
        "shift_id",
        "shift_id",
    ),
    "event_trip": ("driver_status_event", "yellow_tripdata", "zone_id", "pulocationid"),
}


def dq_freshness(
    spark: SparkSession,
    source_dir: str,
    checked_at: datetime = datetime(2024, 7, 3, 12),
) -> DataFrame:
    """Check source freshness as of ``checked_at``, which is a parameter so that reruns are deterministic."""
    inputs = Inputs(spark, source_dir)
    tables = (*TRIP_TABLES, "zone_master")
    return union_with_label(
        "table_name",
        {name: source_checks.freshness(inputs[name], checked_at) for name in tables},
    )


def dq_column_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows that violate each not-null and accepted-values rule."""
    inputs = Inputs(spark, source_dir)
    results = {
        name: source_checks.column_rules(inputs[name], *rules)
        for name, rules in COLUMN_RULES.items()
    }
    return union_with_label("table_name", results)


def dq_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate single-column and composite keys in the raw tables."""
    inputs = Inputs(spark, source_dir)
    duplicate_events = find_duplicate_keys(
        inputs["driver_status_event"], "shift_id", "event_ts"
    )
    duplicate_trips = (
        inputs.trip_outlines()
        .withColumnRenamed("record_count", "row_count")
        .where("row_count > 1")
    )
    duplicates = [
        (duplicate_trips, concat("service_type", lit("_trip")), trip_key()),
        (
            find_duplicate_keys(inputs["trip_assignment"], "trip_key"),
            lit("assignment_trip"),
            col("trip_key"),
        ),
        (
            find_duplicate_keys(inputs["driver_shift"], "shift_id"),
            lit("shift"),
            col("shift_id"),
        ),
        (
            duplicate_events,
            lit("event_moment"),
            concat_ws("|", "shift_id", format_timestamp_micros("event_ts")),
        ),
    ]
    return union_all(
        df.select(rule.alias("rule"), key.alias("key_text"), "row_count")
        for df, rule, key in duplicates
    )


def dq_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orphaned foreign keys: references to unknown zones, vendors, shifts, drivers, vehicles and trips."""
    inputs = Inputs(spark, source_dir)

    def find_orphaned_keys(
        child: str, child_column: str, parent: str, parent_column: str
    ) -> DataFrame:
        parent_df = (
            inputs.records().select(trip_key()) if parent == "trips" else inputs[parent]
        )
        return orphans(inputs[child], child_column, parent_df, parent_column).select(
            lit(child).alias("child_table"),
            lit(child_column).alias("child_column"),
            col(child_column).cast("string").alias("orphan_value"),
            "row_count",
        )

    return union_all(
        find_orphaned_keys(*relationship) for relationship in RELATIONSHIPS
    )


def dq_scd2_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report overlaps and gaps between consecutive SCD2 master data versions, with the affected trips."""
    inputs = Inputs(spark, source_dir)
    return find_version_gaps_and_overlaps(
        inputs["zone_master"], inputs["vendor_master"], inputs.trip_outlines()
    )


def dq_time_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find shifts whose status intervals add up to more than the shift duration."""
    return assertions.overdrawn_shifts(int_shift_occupancy(spark, source_dir))


def dq_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the large raw tables: data type, nulls, distinct values and range."""
    inputs = Inputs(spark, source_dir)
    tables = (*TRIP_TABLES, "driver_status_event")
    return union_with_label(
        "table_name", {name: profile.profile_table(inputs[name]) for name in tables}
    )


def approx_profile_distincts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the large raw tables in a single pass, using approximate distinct counts."""
    inputs = Inputs(spark, source_dir)
    tables = (*TRIP_TABLES, "driver_status_event", "trip_assignment")
    return union_with_label(
        "table_name",
        {name: profile.profile_table_approx(inputs[name]) for name in tables},
    )


def dq_top_values(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Return the most frequent values of every column in the raw trip tables."""
    inputs = Inputs(spark, source_dir)
    return union_with_label(
        "table_name",
        {name: profile.get_top_values(inputs[name], top) for name in TRIP_TABLES},
    )


def dq_join_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report matched rows, unmatched rows and fan-out for each monitored join."""
    inputs = Inputs(spark, source_dir)
    join_profiles = {
        name: profile_join(inputs[left], inputs[right], *keys)
        for name, (left, right, *keys) in MONITORED_JOINS.items()
    }
    return union_with_label("join_name", join_profiles)
