"""Vehicle activity inferred from trips alone: sessions, breaks and status events.

Functions that order trips scan their input more than once, so pass them materialized trips.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from meterhouse.functions import ColumnOrName, alias_columns
from meterhouse.functions.clock import DateRange, interval_literal, seconds_between
from meterhouse.functions.keys import hash_bucket, format_padded_id
from meterhouse.functions.numbers import total
from meterhouse.functions.trips import has_usable_times
from meterhouse.models.conform import TIME_COLUMNS, ZONE_COLUMNS
from meterhouse.models.status import effective_end
from meterhouse.operators.first_come import find_blocking_spans
from meterhouse.operators.ordered import OrderedGroups, build_ordered_groups
from meterhouse.operators.spans import join_contained

# Idle time thresholds above which a vehicle starts a new session or a driver is on a break.
SESSION_GAP = timedelta(hours=5)
BREAK_GAP = timedelta(minutes=25)
# Time from sign-on to the first pickup, and from the last dropoff to sign-off.
SIGN_ON_LEAD = timedelta(minutes=7)
SIGN_OFF_LAG = timedelta(minutes=4)
# Time from dispatch to pickup, and the delay before a status change takes effect.
DISPATCH_LEAD = timedelta(minutes=3)
STATUS_DELAY = timedelta(minutes=1)

_TRIP_ORDER = (*TIME_COLUMNS, "trip_key")


def is_candidate(window: DateRange) -> Column:
    """Return whether a trip has usable timestamps and a pickup within ``window``."""
    return window.holds_time("pickup_datetime") & has_usable_times()


def is_in_sample(percent: int) -> Column:
    """Return whether a trip is in a deterministic ``percent``% sample, based only on its key."""
    return hash_bucket(concat("trip_key", lit("fleet")), 100) < percent


def bucket_candidates(
    trips: DataFrame, window: DateRange, num_vehicles: int
) -> DataFrame:
    """Assign each candidate trip a 1-based vehicle bucket by hashing its key."""
    bucket = (hash_bucket("trip_key", num_vehicles) + 1).alias("vehicle_bucket")
    return trips.where(is_candidate(window)).select(
        "trip_key",
        bucket,
        *TIME_COLUMNS,
        *ZONE_COLUMNS,
        "trip_distance",
        "total_amount",
    )


def _without_overlaps(candidates: DataFrame) -> OrderedGroups:
    previous_dropoff = col("_previous_dropoff")
    return (
        build_ordered_groups(candidates, ["vehicle_id"], _TRIP_ORDER)
        .with_previous("_previous_dropoff", "dropoff_datetime")
        .where(previous_dropoff.isNull() | (col("pickup_datetime") >= previous_dropoff))
    )


def drop_overlaps(candidates: DataFrame) -> DataFrame:
    """Drop trips that start before the vehicle's previous candidate ends, even if that candidate is also dropped."""
    return _without_overlaps(candidates).rows.select(*candidates.columns)


def resolve_overlaps(candidates: DataFrame) -> DataFrame:
    """Flag each candidate with ``is_kept`` so that no two kept trips of a vehicle overlap.

    Only a kept trip can block another; ``blocked_by`` identifies the blocking trip.
    """
    with_blockers = find_blocking_spans(candidates, "vehicle_id", *_TRIP_ORDER)
    return with_blockers.select(
        "trip_key", "vehicle_id", isnull("blocked_by").alias("is_kept"), "blocked_by"
    )


def sessionize(candidates: DataFrame) -> DataFrame:
    """Drop overlaps, then number each vehicle's working sessions from 1 as ``shift_seq``."""
    gap = col("gap_seconds")
    return (
        _without_overlaps(candidates)
        .with_previous("_kept_dropoff", "dropoff_datetime")
        .with_column("gap_seconds", seconds_between("_kept_dropoff", "pickup_datetime"))
        .with_column(
            "is_shift_start", gap.isNull() | (gap > SESSION_GAP.total_seconds())
        )
        .with_running_sum("shift_seq", col("is_shift_start").cast("long"))
        .rows.select(*candidates.columns, "gap_seconds", "is_shift_start", "shift_seq")
    )


def _with_next_pickup(trips: DataFrame) -> OrderedGroups:
    return build_ordered_groups(trips, ["shift_id"], _TRIP_ORDER).with_next(
        "next_pickup_ts", "pickup_datetime"
    )


def _precedes_break() -> Column:
    return col("next_pickup_ts") > col("dropoff_datetime") + interval_literal(BREAK_GAP)


def find_breaks(trips: DataFrame) -> DataFrame:
    """Find gaps longer than ``BREAK_GAP`` between consecutive trips in a shift, keyed by the preceding trip."""
    return (
        _with_next_pickup(trips)
        .rows.where(_precedes_break())
        .select(
            "trip_key",
            "shift_id",
            (col("dropoff_datetime") + interval_literal(STATUS_DELAY)).alias(
                "break_start_ts"
            ),
            "next_pickup_ts",
            seconds_between("dropoff_datetime", "next_pickup_ts").alias("gap_seconds"),
            col("dropoff_location_id").alias("zone_id"),
        )
    )


def derive_status_events(shifts: DataFrame, trips: DataFrame) -> DataFrame:
    """Derive status events from shifts and their trips, numbered sequentially within each shift."""

    def make_event(
        sort_order: int, status: str, event_ts: Column, zone: ColumnOrName
    ) -> Column:
        """Build an event struct. ``sort_order`` breaks timestamp ties; events with a null timestamp are dropped later."""
        return struct(
            *alias_columns(
                {
                    "kind": lit(sort_order),
                    "status_code": lit(status),
                    "event_ts": event_ts,
                    "zone_id": zone,
                }
            )
        )

    sign_on = col("shift_start_ts")
    pickup = col("pickup_datetime")
    dropoff = col("dropoff_datetime")
    null_zone = lit(None).cast("long")
    delay = interval_literal(STATUS_DELAY)
    shift_events = array(
        make_event(1, "LOGIN", sign_on, null_zone),
        make_event(2, "AVAILABLE", sign_on + delay, null_zone),
        make_event(7, "LOGOUT", col("shift_end_ts"), null_zone),
    )
    trip_events = array(
        make_event(
            3,
            "DISPATCHED",
            pickup - interval_literal(DISPATCH_LEAD),
            "pickup_location_id",
        ),
        make_event(4, "ON_TRIP", pickup, "pickup_location_id"),
        make_event(5, "AVAILABLE", dropoff, "dropoff_location_id"),
        make_event(
            6, "BREAK", when(_precedes_break(), dropoff + delay), "dropoff_location_id"
        ),
    )
    shift_trips = _with_next_pickup(trips).join_groups(shifts.select("shift_id"))
    events = (
        shift_trips.rows.select("shift_id", "trip_key", inline(trip_events))
        .unionByName(
            shifts.select("shift_id", inline(shift_events)), allowMissingColumns=True
        )
        .where(col("event_ts").isNotNull())
    )
    numbered = shift_trips.reordered(
        events, ["event_ts", "kind", "trip_key"]
    ).with_position("event_seq")
    return numbered.rows.select(
        "shift_id", "event_seq", "event_ts", "status_code", "zone_id", "trip_key"
    )


def match_trips_to_shifts(trips: DataFrame, shifts: DataFrame) -> DataFrame:
    """Join each trip to every shift of its vehicle that contains it, and flag the shift recorded by dispatch.

    An unmatched trip produces one row with a null ``shift_id``.
    """
    trips = trips.withColumnRenamed("shift_id", "recorded_shift_id")
    shift_spans = shifts.select(
        "vehicle_id", "shift_id", "driver_id", "shift_start_ts", effective_end()
    )
    matches = join_contained(
        trips,
        shift_spans,
        "vehicle_id",
        TIME_COLUMNS,
        ("shift_start_ts", "effective_end_ts"),
    )
    return (
        trips.select("trip_key", "vehicle_id", "recorded_shift_id")
        .join(matches.select("trip_key", "shift_id", "driver_id"), "trip_key", "left")
        .withColumn(
            "is_recorded_shift", col("shift_id").eqNullSafe(col("recorded_shift_id"))
        )
    )


def assign_trip_ids(trips: DataFrame) -> DataFrame:
    """Add a global 1-based sequence number and a formatted label, ordered by vehicle, pickup time and trip key."""
    return (
        build_ordered_groups(trips, [], ["vehicle_id", "pickup_datetime", "trip_key"])
        .with_position("sequence_no")
        .rows.withColumn("sequence_label", format_padded_id("TA-", "sequence_no", 9))
    )


def aggregate_sessions(sessionized: DataFrame) -> DataFrame:
    """Aggregate to one row per session with estimated sign-on and sign-off times, trip count and miles."""
    return sessionized.groupBy("vehicle_id", "shift_seq").agg(
        (F.min("pickup_datetime") - interval_literal(SIGN_ON_LEAD)).alias(
            "shift_start_ts"
        ),
        (F.max("dropoff_datetime") + interval_literal(SIGN_OFF_LAG)).alias(
            "shift_end_ts"
        ),
        count("*").alias("trip_count"),
        total("trip_distance").alias("shift_miles"),
    )


def assign_shift_ids(sessions: DataFrame) -> DataFrame:
    """Assign each session a ``shift_id`` from a gapless sequence across all vehicles."""
    numbered = (
        build_ordered_groups(sessions, [], ["vehicle_id", "shift_seq"])
        .with_position("position")
        .rows
    )
    return numbered.select(
        format_padded_id("SH-", "position", 8).alias("shift_id"), *sessions.columns
    )
