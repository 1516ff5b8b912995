"""Shift models: occupancy, revenue and cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from meterhouse.functions import alias_columns
from meterhouse.functions import trips as trip
from meterhouse.functions.numbers import add_up, seconds_to_hours, safe_divide, total
from meterhouse.models.staging import stage_shifts
from meterhouse.models.status import WAITING_STATUSES, sum_status_seconds
from meterhouse.operators.joins import salted_join
from meterhouse.sources.lookups import REVENUE_TYPES

# Number of working days over which a weekly lease is prorated.
WORKING_DAYS_PER_WEEK = 6

# Trip columns required by the shift revenue aggregates.
REVENUE_INPUT_COLUMNS = (
    *("pickup_datetime", "dropoff_datetime", "trip_distance", "payment_type"),
    *("fare_amount", "tip_amount", *trip.SURCHARGES, "airport_fee", "total_amount"),
)

# Additional occupancy columns stored in the fact table for ad hoc queries; no report uses them.
SHIFT_DETAIL_COLUMNS = (
    "effective_end_ts",
    "available_seconds",
    "unaccounted_seconds",
    "idle_rate",
    "negative_interval_count",
)


def accounted_seconds() -> Column:
    """Return the sum of a shift's on-trip, available and break seconds."""
    return add_up("on_trip_seconds", "available_seconds", "break_seconds").alias(
        "accounted_seconds"
    )


def shift_occupancy(shifts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Break down each shift's online time into on-trip, available, break and unaccounted time.

    Unaccounted time can be negative; any nonzero value indicates data quality issues in the status stream.
    """
    status_durations = {
        "on_trip_seconds": sum_status_seconds("ON_TRIP"),
        "available_seconds": sum_status_seconds(*WAITING_STATUSES),
        "break_seconds": sum_status_seconds("BREAK"),
        "dispatch_seconds": sum_status_seconds("DISPATCHED"),
    }
    interval_totals = intervals.groupBy("shift_id").agg(
        *alias_columns(status_durations),
        count("*").alias("event_count"),
        count_if("is_negative_interval").alias("negative_interval_count"),
    )
    return (
        stage_shifts(shifts)
        .join(interval_totals, "shift_id", "left")
        .fillna(0, [*status_durations, "negative_interval_count"])
        .select(
            "shift_id",
            "shift_date",
            "effective_end_ts",
            "is_unclosed_shift",
            "online_seconds",
            *status_durations,
            (col("online_seconds") - accounted_seconds()).alias("unaccounted_seconds"),
            safe_divide("on_trip_seconds", "online_seconds").alias("occupancy_rate"),
            safe_divide("available_seconds", "online_seconds").alias("idle_rate"),
            "event_count",
            "negative_interval_count",
            "odometer_miles",
        )
    )


def _revenue_aggregates() -> dict[str, Column]:
    """Return aggregate expressions over a shift's trips, keyed by output column name."""
    return {
        "trip_count": count("*"),
        "gross_revenue": total("total_amount"),
        "fare_revenue": total("fare_amount"),
        "tip_revenue": total("tip_amount"),
        "airport_fee_collected": total("airport_fee"),
        "surcharge_collected": total(trip.total_surcharges()),
        "recognised_revenue": total(
            when(col("payment_type").isin(REVENUE_TYPES), col("total_amount"))
        ),
        "paid_miles": total("trip_distance"),
        "paid_seconds": F.sum(trip.trip_seconds()),
    }


def _shift_cost() -> Column:
    """Return the shift cost: a fixed rate for lease drivers, or a share of gross revenue for owner-operators."""
    lease_type = col("lease_type")
    rate = col("lease_rate")
    return (
        when(lease_type == "lease_daily", rate)
        .when(lease_type == "lease_weekly", rate / WORKING_DAYS_PER_WEEK)
        .when(
            lease_type == "owner_operator",
            col("gross_revenue") * col("revenue_share_pct"),
        )
    )


def shift_economics(
    shifts: DataFrame, trips: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Compute each shift's revenue, cost and margin under the driver's lease. ``trips`` must include ``shift_id``."""
    measures = _revenue_aggregates()
    shift_revenue = (
        trips.where(col("shift_id").isNotNull())
        .groupBy("shift_id")
        .agg(*alias_columns(measures))
    )
    return (
        salted_join(shifts, drivers, ["driver_id"], "shift_id", "left")
        .join(shift_revenue, "shift_id", "left")
        .fillna(0, list(measures))
        .select(
            "shift_id",
            col("driver_id").alias("driver_key"),
            col("vehicle_id").alias("vehicle_key"),
            col("home_garage_id").alias("garage_key"),
            "lease_type",
            *measures,
            _shift_cost().alias("shift_cost"),
            (col("gross_revenue") - _shift_cost()).alias("shift_margin"),
        )
    )


def build_shift_fact(economics: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Join each shift's financial measures to its time and mileage measures."""
    return economics.join(occupancy, "shift_id").select(
        "shift_id",
        "shift_date",
        "driver_key",
        "vehicle_key",
        "garage_key",
        "lease_type",
        "is_unclosed_shift",
        "online_seconds",
        "on_trip_seconds",
        "break_seconds",
        "occupancy_rate",
        *_revenue_aggregates(),
        "shift_cost",
        "shift_margin",
        safe_divide("gross_revenue", seconds_to_hours("online_seconds")).alias(
            "revenue_per_online_hour"
        ),
        safe_divide("gross_revenue", "paid_miles").alias("revenue_per_paid_mile"),
        "odometer_miles",
        safe_divide("paid_miles", "odometer_miles").alias("paid_mile_ratio"),
        *SHIFT_DETAIL_COLUMNS,
    )


def unlisted_shifts(
    shifts: DataFrame, drivers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return shifts with an unknown driver or vehicle, which the corresponding rollups omit."""
    for entity, dimension in (("driver", drivers), ("vehicle", vehicles)):
        known_ids = dimension.select(
            f"{entity}_id", lit(True).alias(f"is_known_{entity}")
        )
        shifts = salted_join(shifts, known_ids, [f"{entity}_id"], "shift_id", "left")
    flagged = shifts.select(
        "shift_id", "driver_id", "vehicle_id", "is_known_driver", "is_known_vehicle"
    ).fillna(False)
    return flagged.where("NOT (is_known_driver AND is_known_vehicle)")
