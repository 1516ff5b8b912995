"""Legacy gold layer, still used by older reports.

It intentionally differs from the finance tables: zones use their current names regardless of trip
date, and rows with unknown zones or payment codes are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from meterhouse.functions.clock import DateRange
from meterhouse.functions.numbers import total
from meterhouse.models.finance import filter_billable_trips, monthly_volume
from meterhouse.models.zones import is_unresolved
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.versions import get_current_versions


def build_zone_lookup(zone_master: DataFrame) -> DataFrame:
    """Return the current zones in the schema of the publisher's lookup file."""
    return get_current_versions(zone_master, "location_id").selectExpr(
        "location_id AS LocationID",
        "borough_name AS Borough",
        "zone_label AS Zone",
        "service_zone",
    )


def build_silver_zones(lookup: DataFrame) -> DataFrame:
    """Rename the zone lookup columns to their conformed names."""
    return lookup.selectExpr(
        "LocationID AS location_id",
        "Borough AS borough",
        "Zone AS zone_name",
        "service_zone",
    )


def build_gold_zones(zones: DataFrame) -> DataFrame:
    """Flag silver zones whose borough is a placeholder."""
    return zones.withColumn("is_unknown_borough", is_unresolved("borough"))


def daily_zone_revenue(
    trips: DataFrame, zones: DataFrame, window: DateRange
) -> DataFrame:
    """Aggregate billable trip count and revenue by day and pickup zone."""
    measures = {
        "fare_revenue": "fare_amount",
        "tip_revenue": "tip_amount",
        "total_revenue": "total_amount",
    }
    return (
        filter_billable_trips(trips, window)
        .groupBy("trip_date", "pickup_location_id")
        .agg(
            count("*").alias("trip_count"),
            *(total(amount).alias(name) for name, amount in measures.items()),
        )
        .join(
            broadcast_if_small(zones),
            col("pickup_location_id") == col("location_id"),
            "left",
        )
        .select(
            "trip_date",
            "pickup_location_id",
            "borough",
            "zone_name",
            "trip_count",
            *measures,
        )
    )


def monthly_service_summary(
    trips: DataFrame, payment_types: DataFrame, window: DateRange
) -> DataFrame:
    """Summarize billable volume and revenue by month, fleet and payment label."""
    return (
        monthly_volume(trips, window, "payment_type")
        .join(payment_types, "payment_type", "left")
        .groupBy("trip_month", "service_type", "payment_type_desc")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("trip_count", "total_miles", "total_revenue")
            )
        )
        .withColumn("avg_fare", col("total_revenue") / col("trip_count"))
    )


def select_payment_labels(payment_methods: DataFrame) -> DataFrame:
    """Select the payment codes and their labels."""
    return payment_methods.selectExpr(
        "payment_type", "payment_method_name AS payment_type_desc"
    )
