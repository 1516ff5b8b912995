"""Models for the for-hire feed: app-dispatched trips that compete with both taxi fleets.

For-hire records have no meter total, vendor or payment type, so they are excluded from the conformed
trips and only combined with them as daily volume per zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    lit,
    nullif,
    trim,
    upper,
)

from meterhouse.functions import alias_columns
from meterhouse.functions import trips as trip
from meterhouse.functions.clock import DateRange, second_text
from meterhouse.functions.keys import surrogate_key
from meterhouse.functions.numbers import add_up, format_two_decimals
from meterhouse.models.conform import TIME_COLUMNS, ZONE_COLUMNS
from meterhouse.models.zones import with_zone_as_of, zone_name
from meterhouse.operators.dedup import deduplicate_by_key
from meterhouse.sources.raw import FLEETS

FOR_HIRE = "for_hire"

# Maps source column names to conformed names.
FEED_COLUMNS = {
    "hvfhs_license_num": "operator_licence",
    "pickup_datetime": "pickup_datetime",
    "dropoff_datetime": "dropoff_datetime",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
    "trip_miles": "trip_distance",
    "base_passenger_fare": "fare_amount",
    "tips": "tip_amount",
    "_source_file": "_source_file",
}


def stage_trips(feed: DataFrame) -> DataFrame:
    """Add a surrogate key and deduplicate for-hire trips, keeping the first file's record as for taxis.

    Platforms correct fares and tips when they resend a trip, so the key excludes amounts. A refund
    repeats a trip with negated amounts and is treated as a separate trip, as it is for taxis.
    """
    records = feed.select(
        *(col(old).alias(new) for old, new in FEED_COLUMNS.items())
    ).withColumns(
        {
            "operator_licence": upper(trim("operator_licence")),
            "is_refund": coalesce(
                nullif("fare_amount", lit(0.0)), "tip_amount", lit(0.0)
            )
            < 0,
        }
    )
    natural_key = (
        "operator_licence",
        *map(second_text, TIME_COLUMNS),
        *ZONE_COLUMNS,
        format_two_decimals("trip_distance"),
        "is_refund",
    )
    tiebreak_columns = (
        "_source_file",
        *TIME_COLUMNS,
        "trip_distance",
        "fare_amount",
        "tip_amount",
    )
    service = lit(FOR_HIRE)
    keyed_records = records.select(
        surrogate_key(service, *natural_key).alias("trip_key"),
        service.alias("service_type"),
        "*",
    )
    return deduplicate_by_key(
        keyed_records, ["trip_key"], [asc_nulls_last(name) for name in tiebreak_columns]
    )


def daily_zone_volume(
    taxi_trips: DataFrame,
    for_hire_trips: DataFrame,
    zone_master: DataFrame,
    window: DateRange,
) -> DataFrame:
    """Count each service's pickups by day and zone and compute the for-hire share, keeping unknown zones."""
    columns = ("service_type", "pickup_datetime", "pickup_location_id")
    trip_counts = {
        f"{service}_trips": count_if(col("service_type") == service)
        for service in (*FLEETS, FOR_HIRE)
    }
    volume = (
        taxi_trips.select(*columns)
        .union(for_hire_trips.select(*columns))
        .where(window.holds_time("pickup_datetime"))
        .groupBy(trip.pickup_date(), "pickup_location_id")
        .agg(*alias_columns(trip_counts))
    )
    return (
        with_zone_as_of(volume, zone_master, zone_name(), "borough_name", how="left")
        .select(
            "pickup_date",
            "pickup_location_id",
            "zone_name",
            "borough_name",
            *trip_counts,
        )
        .withColumn("for_hire_share", col("for_hire_trips") / add_up(*trip_counts))
    )
