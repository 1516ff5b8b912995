"""Validity gaps and overlaps in versioned master data, with affected trip counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from meterhouse.functions import trips as trip
from meterhouse.functions.numbers import or_zero
from meterhouse.operators.stacking import union_with_label
from meterhouse.operators.versions import VALID_TO, find_gaps_and_overlaps


def find_version_gaps_and_overlaps(
    zone_master: DataFrame, vendor_master: DataFrame, trips: DataFrame
) -> DataFrame:
    """Find gaps and overlaps between consecutive zone and vendor versions, and count the pickups in each."""
    version_issues = union_with_label(
        "dimension",
        {
            "zone": find_gaps_and_overlaps(
                zone_master.withColumnRenamed("location_id", "natural_key"),
                "natural_key",
            ),
            "vendor": find_gaps_and_overlaps(
                vendor_master.withColumnRenamed("vendor_id", "natural_key"),
                "natural_key",
            ),
        },
    )
    daily_counts = (
        trips.select(
            trip.pickup_date(),
            col("pickup_location_id").alias("zone"),
            col("vendor_id").alias("vendor"),
        )
        .unpivot("pickup_date", ["zone", "vendor"], "used_dimension", "used_key")
        .groupBy("used_dimension", "used_key", "pickup_date")
        .count()
    )
    join_conditions = [
        col("dimension") == col("used_dimension"),
        col("natural_key") == col("used_key"),
        col("pickup_date") >= least(VALID_TO, "next_from_date"),
        col("pickup_date") < greatest(VALID_TO, "next_from_date"),
    ]
    affected_trips = or_zero(F.sum("count")).alias("affected_trips")
    return (
        version_issues.join(daily_counts, join_conditions, "left")
        .groupBy(*version_issues.columns)
        .agg(affected_trips)
    )
