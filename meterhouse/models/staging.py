"""Staging views for ad hoc queries: all source rows and columns, plus common derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from meterhouse.functions import trips as trip
from meterhouse.functions.clock import day_of, seconds_between
from meterhouse.functions.numbers import remove_float_noise
from meterhouse.models.status import WAITING_STATUSES, effective_end, skew_seconds


def stage_trips(trips: DataFrame) -> DataFrame:
    """Add pickup date, pickup hour, duration and average speed to conformed trips."""
    return trips.select(
        "*", trip.pickup_date(), trip.pickup_hour(), trip.trip_seconds(), trip.avg_mph()
    )


def stage_shifts(shifts: DataFrame) -> DataFrame:
    """Add each shift's effective end (estimated if unclosed), date, unclosed flag, duration and mileage."""
    return shifts.withColumn("effective_end_ts", effective_end()).withColumns(
        {
            "shift_date": day_of("shift_start_ts"),
            "is_unclosed_shift": isnull("shift_end_ts"),
            "online_seconds": seconds_between("shift_start_ts", "effective_end_ts"),
            "odometer_miles": remove_float_noise(
                col("odometer_end") - col("odometer_start")
            ),
        }
    )


def stage_events(events: DataFrame) -> DataFrame:
    """Add the arrival delay and the occupied and available flags to status events."""
    status = col("status_code")
    return events.withColumns(
        {
            "skew_seconds": skew_seconds(),
            "is_occupied": status == "ON_TRIP",
            "is_available": status.isin(*WAITING_STATUSES),
        }
    )
