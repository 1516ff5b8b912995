"""Derived columns for a conformed trip: key, times, speed and fare components."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, when

from meterhouse.functions.clock import (
    day_of,
    interval_literal,
    month_start,
    second_text,
    seconds_between,
)
from meterhouse.functions.keys import surrogate_key
from meterhouse.functions.numbers import (
    add_up,
    or_zero,
    safe_divide,
    round_to_cents,
    format_two_decimals,
)
from meterhouse.sources.lookups import TIP_CAPTURING_TYPES

SURCHARGES = ("extra", "mta_tax", "improvement_surcharge", "congestion_surcharge")

# At or above this duration, assume the meter was left running.
MAX_TRIP_DURATION = timedelta(hours=6)


def trip_key() -> Column:
    """Hash the trip's natural key. Meter records have no id, and dispatch identifies trips by the same hash."""
    return surrogate_key(
        "service_type",
        "vendor_id",
        second_text("pickup_datetime"),
        second_text("dropoff_datetime"),
        "pickup_location_id",
        "dropoff_location_id",
        format_two_decimals("trip_distance"),
        format_two_decimals("total_amount"),
    ).alias("trip_key")


def pickup_date() -> Column:
    """Return the pickup date."""
    return day_of("pickup_datetime").alias("pickup_date")


def pickup_hour() -> Column:
    """Return the pickup hour, from 0 to 23."""
    return hour("pickup_datetime").alias("pickup_hour")


def trip_month() -> Column:
    """Return the first day of the pickup month."""
    return month_start("pickup_datetime").alias("trip_month")


def trip_seconds() -> Column:
    """Return the metered duration in seconds, which may be 0 or negative."""
    return seconds_between("pickup_datetime", "dropoff_datetime").alias("trip_seconds")


def avg_mph() -> Column:
    """Return the average speed in mph, or null if the distance is null or the duration is 0 or null."""
    return safe_divide(col("trip_distance") * 3600, trip_seconds()).alias("avg_mph")


def is_faster_than(limit_mph: float) -> Column:
    """Check whether the speed, rounded to six decimal places, exceeds the limit. False if the speed is null."""
    speed = avg_mph()
    # Rounding is expensive, so skip it for the many trips well below the limit.
    return when(speed > limit_mph - 1, F.round(speed, 6) > limit_mph).otherwise(False)


def has_usable_times() -> Column:
    """Check whether the trip duration is positive and below ``MAX_TRIP_DURATION``."""
    pickup = col("pickup_datetime")
    dropoff = col("dropoff_datetime")
    return (dropoff > pickup) & (dropoff < pickup + interval_literal(MAX_TRIP_DURATION))


def is_billable() -> Column:
    """Check whether the total amount is positive. Refunds and voided trips don't count as revenue."""
    return (col("total_amount") > 0).alias("is_billable")


def total_surcharges() -> Column:
    """Sum the surcharges common to both fleets, rounded to cents."""
    return round_to_cents(add_up(*SURCHARGES)).alias("total_surcharges")


def fare_residual_excl_fee() -> Column:
    """Return the total amount minus fare, tip, tolls and surcharges."""
    component_sum = (
        add_up("fare_amount", "tip_amount", "tolls_amount") + total_surcharges()
    )
    return round_to_cents(or_zero("total_amount") - component_sum).alias(
        "fare_residual_excl_fee"
    )


def fare_residual() -> Column:
    """Return the total amount minus all fare components, including the airport fee."""
    return round_to_cents(fare_residual_excl_fee() - or_zero("airport_fee")).alias(
        "fare_residual"
    )


def has_unexplained_residual() -> Column:
    """Check whether the total differs from the sum of its components by more than a cent."""
    return (F.abs(fare_residual()) > 0.01).alias("has_unexplained_residual")


def tip_rate_on_fare() -> Column:
    """Return the recorded tip as a fraction of the fare."""
    return safe_divide("tip_amount", "fare_amount").alias("tip_rate_on_fare")


def measurable_tip_rate() -> Column:
    """Return the tip rate for payment types that record tips, otherwise null. A cash tip is unknown, not zero."""
    return when(
        col("payment_type").isin(TIP_CAPTURING_TYPES), tip_rate_on_fare()
    ).alias("measurable_tip_rate")


def airport_fee_status() -> Column:
    """Classify the airport fee as present, missing or not applicable (green cabs never charge one)."""
    return (
        when(col("service_type") == "green", "not_applicable")
        .when(col("airport_fee").isNull(), "missing")
        .otherwise("present")
        .alias("airport_fee_status")
    )
