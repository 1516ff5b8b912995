"""Trip-grain models, including the central trip fact table. Trips that fail quality checks are kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from meterhouse.functions import trips as trip
from meterhouse.functions.clock import date_key
from meterhouse.functions.numbers import or_zero
from meterhouse.models.conform import TIME_COLUMNS, ZONE_COLUMNS
from meterhouse.models.trip_quality import trip_quality_key, with_quality_flags
from meterhouse.models.zones import with_zone_as_of
from meterhouse.operators.versions import VALID_FROM, VALID_TO, join_as_of, version_key
from meterhouse.settings import Settings
from meterhouse.sources.lookups import (
    AIRPORT_ZONES,
    PAYMENT_TYPES,
    REVENUE_TYPES,
    TIP_CAPTURING_TYPES,
)
from meterhouse.sources.schemas import LOAD_METADATA_COLUMNS

# Maps conformed column names to the fact table's dimension key names.
FACT_COLUMN_MAPPING = {
    "service_type": "service_type_key",
    "payment_type": "payment_method_key",
    "rate_code_id": "rate_plan_key",
    "driver_id": "driver_key",
    "vehicle_id": "vehicle_key",
}
# Assignment columns included in the fact table.
ATTRIBUTION_COLUMNS = ("shift_id", "driver_id", "vehicle_id", "assignment_method")


def enrich_trips(trips: DataFrame) -> DataFrame:
    """Return each trip's pickup date, pickup hour, duration, average speed and fleet-specific columns."""
    return trips.select(
        "trip_key",
        "service_type",
        trip.pickup_date(),
        trip.pickup_hour(),
        trip.trip_seconds(),
        trip.avg_mph(),
        "airport_fee",
        "ehail_fee",
        "trip_type",
        trip.airport_fee_status(),
    )


def compute_fare_components(trips: DataFrame) -> DataFrame:
    """Compute each trip's fare components, unexplained residual and tip rates."""

    def has_payment_type(payment_types: list[int]) -> Column:
        code = col("payment_type")
        return when(code.isin(PAYMENT_TYPES), code.isin(payment_types))

    return trips.select(
        "trip_key",
        "total_amount",
        or_zero("airport_fee").alias("airport_fee"),
        trip.total_surcharges(),
        trip.fare_residual_excl_fee(),
        trip.fare_residual(),
        trip.has_unexplained_residual(),
        trip.tip_rate_on_fare(),
        trip.measurable_tip_rate(),
        has_payment_type(TIP_CAPTURING_TYPES).alias("tip_is_captured"),
        has_payment_type(REVENUE_TYPES).alias("counts_as_revenue"),
    )


def build_trip_fact(
    trips: DataFrame,
    zone_master: DataFrame,
    vendor_master: DataFrame | None,
    settings: Settings,
) -> DataFrame:
    """Build the central trip fact table, with measures and dimension keys as of the pickup date.

    ``trips`` comes from ``attributed_trips``; most belong to other operators and have no shift. All
    columns are computed in one pass, and any load metadata is preserved. Assignment columns are omitted
    if the input lacks them, and ``vendor_key`` is omitted if ``vendor_master`` is None.
    """
    dated_trips = trips.select("*", trip.pickup_date(), trip.pickup_hour())
    enriched = with_quality_flags(dated_trips, zone_master, settings)
    for role in ("pickup", "dropoff"):
        zone_key = version_key("location_id").alias(f"{role}_zone_key")
        enriched = with_zone_as_of(
            enriched, zone_master, zone_key, zone=f"{role}_location_id", how="left"
        )
    if vendor_master is not None:
        vendors = vendor_master.select(
            "vendor_id",
            VALID_FROM,
            VALID_TO,
            version_key("vendor_id").alias("vendor_key"),
        )
        enriched = join_as_of(enriched, vendors, ["vendor_id"], "pickup_date")
    attribution_columns = (
        *ATTRIBUTION_COLUMNS,
        col("shift_id").isNotNull().alias("is_fleet_attributed"),
    )
    return enriched.select(
        "trip_key",
        when(
            settings.calendar.holds_date("pickup_date"), date_key("pickup_date")
        ).alias("pickup_date_key"),
        "pickup_date",
        "pickup_hour",
        settings.bands.daypart_code("pickup_hour").alias("daypart_code"),
        "service_type",
        "pickup_zone_key",
        "dropoff_zone_key",
        *([] if vendor_master is None else ["vendor_key"]),
        "payment_type",
        "rate_code_id",
        trip_quality_key(),
        *(attribution_columns if "shift_id" in trips.columns else []),
        *TIME_COLUMNS,
        *ZONE_COLUMNS,
        "passenger_count",
        "store_and_fwd_flag",
        "trip_type",
        "trip_distance",
        trip.trip_seconds(),
        trip.avg_mph(),
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
        "airport_fee",
        "ehail_fee",
        "total_amount",
        trip.total_surcharges(),
        trip.fare_residual(),
        trip.measurable_tip_rate(),
        "is_billable",
        trip.airport_fee_status(),
        *(name for name in LOAD_METADATA_COLUMNS if name in trips.columns),
    ).withColumnsRenamed(FACT_COLUMN_MAPPING)


def conform_trip_fact(fact: DataFrame) -> DataFrame:
    """Rename the stored fact table's columns back to the conformed names used by other models."""
    return fact.withColumnsRenamed(
        {new: old for old, new in FACT_COLUMN_MAPPING.items()}
    )


def is_airport_pickup() -> Column:
    """Return whether the pickup location is an airport zone."""
    return col("pickup_location_id").isin(*AIRPORT_ZONES)


def filter_airport_pickups(trips: DataFrame) -> DataFrame:
    """Return trips picked up at an airport, with their fee components."""
    return trips.where(is_airport_pickup()).select(
        "trip_key",
        "service_type",
        "pickup_datetime",
        *ZONE_COLUMNS,
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        trip.total_surcharges(),
        "airport_fee",
        trip.airport_fee_status(),
        trip.fare_residual(),
        "total_amount",
    )
