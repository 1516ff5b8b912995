"""Convert driver status events to intervals and aggregate their durations by zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    size,
    when,
)

from meterhouse.functions import alias_columns
from meterhouse.functions.bands import Bands
from meterhouse.functions.clock import DateRange, day_of, month_start, seconds_between
from meterhouse.functions.numbers import add_up, seconds_to_hours, or_zero, safe_divide
from meterhouse.models.zones import with_current_zone, zone_name
from meterhouse.operators.joins import salted_join
from meterhouse.operators.ordered import build_ordered_groups
from meterhouse.operators.versions import version_key

# Driving to a pickup earns no revenue, so shift metrics count it as waiting.
WAITING_STATUSES = ("AVAILABLE", "DISPATCHED")
# Statuses with their own columns in the zone tables. Unlike shift metrics, these don't count DISPATCHED as waiting.
ZONE_STATUSES = {"on_trip": "ON_TRIP", "available": "AVAILABLE", "break": "BREAK"}

# Interval columns required by the zone tables.
ZONE_TABLE_INPUT_COLUMNS = (
    "zone_natural_key",
    "interval_start_ts",
    "interval_seconds",
    "status_code",
    "driver_key",
    "vehicle_key",
)

# 2^14 HLL registers keep distinct count estimates within about 0.8 percent, using at most 16 KB.
_SKETCH_BITS = 14


def effective_end() -> Column:
    """Return the shift's sign-off time, falling back to dispatch's estimated end time."""
    return coalesce("shift_end_ts", "derived_end_ts").alias("effective_end_ts")


def skew_seconds() -> Column:
    """Return an event's arrival delay in seconds; negative if the device clock was ahead."""
    return seconds_between("event_ts", "received_ts").alias("skew_seconds")


def sum_status_seconds(*status_codes: str) -> Column:
    """Sum interval seconds for the given statuses; null if no intervals match."""
    return F.sum(when(col("status_code").isin(*status_codes), col("interval_seconds")))


def open_intervals(events: DataFrame) -> DataFrame:
    """Map each event to an open-ended interval starting at its event time. Supports streaming DataFrames."""
    return events.select(
        col("event_id").alias("interval_id"),
        "shift_id",
        col("driver_id").alias("driver_key"),
        col("vehicle_id").alias("vehicle_key"),
        col("zone_id").alias("zone_natural_key"),
        "status_code",
        col("event_ts").alias("interval_start_ts"),
        skew_seconds(),
    )


def close_intervals(intervals: DataFrame, shifts: DataFrame) -> DataFrame:
    """Close each interval at the shift's next event, or at the shift end if there is none.

    Events are ordered by event time, not arrival time. Events for unknown shifts are dropped.
    A final event after the shift end produces a 0-second interval, flagged as negative.
    """
    duration = seconds_between("interval_start_ts", "interval_end_ts")
    return (
        build_ordered_groups(
            intervals, ["shift_id"], ["interval_start_ts", "interval_id"]
        )
        .with_next("_next_start", "interval_start_ts")
        .join_groups(shifts.select("shift_id", "shift_start_ts", effective_end()))
        .rows.withColumn("interval_end_ts", coalesce("_next_start", "effective_end_ts"))
        .withColumns(
            {
                "interval_seconds": greatest(duration, lit(0)),
                "is_terminal_interval": isnull("_next_start"),
                "is_negative_interval": duration < 0,
            }
        )
        .drop("_next_start", "effective_end_ts")
    )


def build_interval_fact(
    intervals: DataFrame, zone_master: DataFrame, bands: Bands
) -> DataFrame:
    """Build the interval fact table, adding the start date, hour and daypart and the current zone key."""
    zone_key = version_key("location_id").alias("zone_key")
    hour = F.hour("interval_start_ts")
    return with_current_zone(
        intervals, zone_master, zone_key, zone="zone_natural_key", how="left"
    ).select(
        "interval_id",
        "shift_id",
        "driver_key",
        "vehicle_key",
        day_of("interval_start_ts").alias("interval_date"),
        hour.alias("interval_hour"),
        bands.daypart_code(hour).alias("daypart_code"),
        "zone_key",
        "zone_natural_key",
        "status_code",
        "interval_start_ts",
        "interval_end_ts",
        "interval_seconds",
        "is_terminal_interval",
        "is_negative_interval",
        "skew_seconds",
    )


def _aggregate_by_zone(
    intervals: DataFrame,
    zone_master: DataFrame,
    period_columns: dict[str, Column],
    measures: dict[str, Column],
) -> DataFrame:
    """Aggregate measures by period and current zone, attributing each interval entirely to its start period."""
    zone_column = "zone_natural_key"
    aggregated = intervals.groupBy(*alias_columns(period_columns), zone_column).agg(
        *alias_columns(measures)
    )
    enriched = with_current_zone(
        aggregated,
        zone_master,
        zone_name(),
        "borough_name",
        "is_airport_zone",
        zone=zone_column,
    )
    return enriched.select(
        *period_columns,
        zone_column,
        "zone_name",
        "borough_name",
        "is_airport_zone",
        *measures,
    )


def aggregate_zone_hourly(intervals: DataFrame, zone_master: DataFrame) -> DataFrame:
    """Aggregate on-trip, available and break hours by zone and hour.

    Driver and vehicle cardinality is bounded per zone and hour, so both are counted with ``collect_set``.
    Two ``count_distinct`` aggregates would shuffle three copies of every interval.
    """
    period_columns = {
        "interval_date": day_of("interval_start_ts"),
        "interval_hour": F.hour("interval_start_ts"),
    }
    measures = {
        "interval_count": count("*"),
        "distinct_drivers": size(collect_set("driver_key")).cast("long"),
        "distinct_vehicles": size(collect_set("vehicle_key")).cast("long"),
        "total_hours": seconds_to_hours(F.sum("interval_seconds")),
        **{
            f"{name}_hours": seconds_to_hours(sum_status_seconds(code))
            for name, code in ZONE_STATUSES.items()
        },
        "zone_occupancy_rate": safe_divide(
            sum_status_seconds("ON_TRIP"), F.sum("interval_seconds")
        ),
    }
    return _aggregate_by_zone(
        intervals, zone_master, period_columns, measures
    ).withColumnRenamed("zone_natural_key", "location_id")


def aggregate_zone_monthly(
    intervals: DataFrame, zone_master: DataFrame, window: DateRange
) -> DataFrame:
    """Aggregate hours per status by zone and month within the reporting window.

    Distinct counts are not additive, so this reads the intervals rather than the hourly table. Both
    tables derive hours from the same whole seconds, so they reconcile.
    """
    total_seconds = F.sum("interval_seconds")
    status_durations = {
        name: or_zero(sum_status_seconds(code)) for name, code in ZONE_STATUSES.items()
    }
    measures = {
        "total_hours": seconds_to_hours(total_seconds),
        **{
            f"{name}_hours": seconds_to_hours(seconds)
            for name, seconds in status_durations.items()
        },
        "other_hours": seconds_to_hours(
            total_seconds - add_up(*status_durations.values())
        ),
        "distinct_drivers": count_distinct("driver_key"),
        "distinct_vehicles": count_distinct("vehicle_key"),
        "zone_utilization_rate": safe_divide(
            status_durations["on_trip"], total_seconds
        ),
    }
    intervals_in_window = intervals.where(window.holds_time("interval_start_ts"))
    return _aggregate_by_zone(
        intervals_in_window,
        zone_master,
        {"month_start_date": month_start("interval_start_ts")},
        measures,
    )


def build_zone_daily_sketches(
    events: DataFrame, shifts: DataFrame, zone_master: DataFrame, window: DateRange
) -> DataFrame:
    """Build event counts and mergeable HLL sketches of drivers and vehicles by current zone and day."""
    sketches = (
        salted_join(
            events.where(window.holds_time("event_ts")),
            shifts.select("shift_id"),
            ["shift_id"],
            "event_id",
        )
        .groupBy(
            col("zone_id").alias("zone_natural_key"),
            day_of("event_ts").alias("event_date"),
        )
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg("driver_id", _SKETCH_BITS).alias("drivers"),
            hll_sketch_agg("vehicle_id", _SKETCH_BITS).alias("vehicles"),
        )
    )
    return with_current_zone(sketches, zone_master, zone="zone_natural_key")


def estimate_zone_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct drivers and vehicles by zone and month, plus a total row per zone with a null month."""
    zone_column = "zone_natural_key"
    month_column = "month_start_date"
    estimates = {
        f"distinct_{name}": hll_sketch_estimate(hll_union_agg(name))
        for name in ("drivers", "vehicles")
    }
    return (
        sketches.withColumn(month_column, month_start("event_date"))
        .groupingSets(
            [[zone_column, month_column], [zone_column]], zone_column, month_column
        )
        .agg(F.sum("event_count").alias("event_count"), *alias_columns(estimates))
    )
