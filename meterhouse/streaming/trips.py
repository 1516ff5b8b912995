"""Streaming jobs for the fleets' trip files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from meterhouse.functions.clock import interval_literal
from meterhouse.functions.numbers import remove_float_noise
from meterhouse.functions.trips import (
    MAX_TRIP_DURATION,
    has_usable_times,
    pickup_date,
    trip_key,
)
from meterhouse.models.activity import SESSION_GAP
from meterhouse.models.conform import (
    TIME_COLUMNS,
    TRIP_COLUMNS,
    conform,
    get_tiebreak_columns,
    deduplicate_assignments,
    deduplicate_by_trip_key,
)
from meterhouse.models.finance import daily_zone_revenue
from meterhouse.operators.spans import merge_into_sessions
from meterhouse.sources.merged_table import MergedTable, keys_of, get_partition_values
from meterhouse.sources.raw import DISPATCHED_FLEETS, FLEETS, trip_table
from meterhouse.sources.scratch import materialize
from meterhouse.streaming.job import StreamJob

# Store each trip's source file name so it can be deduplicated against records that arrive later.
_STORED_COLUMNS = (*TRIP_COLUMNS, "_source_file")


class _TripStream(StreamJob):
    def records(self, fleets: Sequence[str]) -> DataFrame:
        """Read the fleets' incoming records as a single conformed stream."""
        return conform(
            {fleet: self.arrivals(trip_table(fleet)) for fleet in fleets}
        ).select(*_STORED_COLUMNS)

    def reported(self, df: DataFrame) -> DataFrame:
        """Filter to records with a pickup time in the reporting window."""
        return df.where(self.settings.window.holds_time("pickup_datetime"))

    def merge_trips(
        self, trips: MergedTable, keyed_df: DataFrame, batch_id: int
    ) -> list[str]:
        """Upsert records into a trips table by ``trip_key`` and return the affected partitions."""
        period = self.period_of("pickup_datetime")
        partitions = get_partition_values(keyed_df, period)
        existing = trips.excerpt(partial(keys_of, keyed_df, "trip_key"), partitions)
        deduplicated_df = deduplicate_by_trip_key(
            existing.plus(keyed_df), keyed_df.drop("trip_key").columns
        )
        existing.replace(deduplicated_df, ["trip_key"], period, batch_id)
        return partitions


class TripUpsert(_TripStream):
    """Upserts trips from both fleets, keeping the preferred record per trip regardless of arrival order."""

    name = "trips"

    def source(self) -> DataFrame:
        return self.records(FLEETS)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.merge_trips(self.table, batch_df.select(trip_key(), "*"), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            "trip_key",
            "service_type",
            *TIME_COLUMNS,
            "pickup_location_id",
            "passenger_count",
            "fare_amount",
            "tip_amount",
            "total_amount",
            "_source_file AS source_file",
        )


class DailyZoneRevenue(_TripStream):
    """Maintains finance's daily zone revenue by recomputing the days and zones affected by each batch."""

    name = "daily_zone_revenue"

    def source(self) -> DataFrame:
        return self.reported(self.records(FLEETS))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        trips = self.state("trips")
        keyed_df = batch_df.select(trip_key(), pickup_date().alias("trip_date"), "*")
        partitions = self.merge_trips(trips, keyed_df, batch_id)
        keys = keys_of(keyed_df, "trip_date", "pickup_location_id")
        revenue = daily_zone_revenue(
            trips.read(partitions, keys), self.raw["zone_master"], self.settings.window
        )
        self.table.excerpt(lambda: keys, partitions).replace(
            revenue, keys.columns, self.period_of("trip_date"), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            "trip_date", "pickup_location_id", "borough", "trip_count", "total_revenue"
        )


class TripAttribution(_TripStream):
    """Joins trips to dispatch assignments, regardless of which arrives first.

    Rows are partitioned by pickup time; unmatched assignments stay in a ``waiting`` partition until their
    trip arrives. Assignments have no pickup time, so finding their rows requires scanning the stored keys.
    """

    name = "trip_attribution"

    _WAITING = "waiting"
    _TRIP = get_tiebreak_columns(["pickup_datetime", "total_amount"])
    _ASSIGNMENT = ("assignment_id", "shift_id", "driver_id", "vehicle_id")

    def source(self) -> DataFrame:
        assignments = self.arrivals("trip_assignment").select(
            "trip_key", *self._ASSIGNMENT
        )
        return self.records(DISPATCHED_FLEETS).unionByName(
            assignments, allowMissingColumns=True
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table
        has_trip = col("pickup_datetime").isNotNull()
        has_assignment = col("assignment_id").isNotNull()
        new_trips = batch_df.where(has_trip).select(trip_key(), *self._TRIP)
        new_assignments = batch_df.where(has_assignment).select(
            "trip_key", *self._ASSIGNMENT
        )
        period = self.period_of("pickup_datetime")

        partitions = {self._WAITING}
        if table.exists:
            partitions.update(get_partition_values(new_trips, period))
        if (
            other_partitions := set(table.parts) - partitions
        ) and not new_assignments.isEmpty():
            partitions.update(
                get_partition_values(
                    table.read(other_partitions, keys_of(new_assignments, "trip_key")),
                    period,
                )
            )

        batch_keys = new_trips.select("trip_key").union(
            new_assignments.select("trip_key")
        )
        existing = table.excerpt(partial(keys_of, batch_keys, "trip_key"), partitions)
        trips = deduplicate_by_trip_key(
            existing.plus(new_trips).where(has_trip), self._TRIP
        )
        assignments = deduplicate_assignments(
            existing.plus(new_assignments).where(has_assignment)
        )
        status = (
            when(~has_trip, "trip_missing")
            .when(has_assignment, "attributed")
            .otherwise("other_operator")
        )
        joined_df = trips.join(assignments, "trip_key", "full").withColumn(
            "status", status
        )
        existing.replace(
            joined_df,
            ["trip_key"],
            coalesce(period.cast("string"), lit(self._WAITING)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            "trip_key",
            "status",
            "pickup_datetime",
            "total_amount",
            *self._ASSIGNMENT[1:],
        )


class ShiftSessions(_TripStream):
    """Sessionizes trips by vehicle. A late trip may extend a session or merge two sessions.

    Sessions are recomputed for the vehicles and partitions affected by each batch. Sessions near a partition
    boundary may cross it, so they are stored as fragments and stitched together in a dedicated partition.
    """

    name = "shift_sessions"

    _STITCHED = "stitched"
    _SESSION = ("vehicle_id", "first_pickup_ts")
    _TRIP = get_tiebreak_columns([*TIME_COLUMNS, "trip_distance"])

    def source(self) -> DataFrame:
        return self.reported(self.records(DISPATCHED_FLEETS))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        trips = self.state("trips")
        new_trips = self._assigned(batch_df.select(trip_key(), *self._TRIP))
        partitions = self.merge_trips(trips, new_trips, batch_id)
        vehicles = keys_of(new_trips, "vehicle_id")
        valid_trips = trips.read(partitions, vehicles).where(has_usable_times())
        intervals = valid_trips.selectExpr(
            "vehicle_id",
            "pickup_datetime AS first_pickup_ts",
            "dropoff_datetime AS last_dropoff_ts",
            "1L AS trip_count",
            "trip_distance AS session_miles",
        )
        fragments = self.state("fragments")
        period = self.period_of("first_pickup_ts")
        period_sessions = self._sessions(
            intervals.withColumn("period", period), "period"
        ).drop("period")
        fragments.excerpt(lambda: vehicles, partitions).replace(
            period_sessions, self._SESSION, period, batch_id
        )

        earliest_mergeable_ts = col("first_pickup_ts") - interval_literal(
            SESSION_GAP + MAX_TRIP_DURATION
        )
        latest_mergeable_ts = col("last_dropoff_ts") + interval_literal(SESSION_GAP)
        is_near_boundary = self.period_of(earliest_mergeable_ts) != self.period_of(
            latest_mergeable_ts
        )
        stitched_sessions = self._sessions(
            fragments.read(keys=vehicles).where(is_near_boundary)
        )
        sessions = (
            fragments.read(partitions, vehicles)
            .where(~is_near_boundary)
            .union(stitched_sessions)
        )
        partition_col = when(is_near_boundary, self._STITCHED).otherwise(
            period.cast("string")
        )
        self.table.excerpt(lambda: vehicles, [*partitions, self._STITCHED]).replace(
            sessions, self._SESSION, partition_col, batch_id
        )

    def _assigned(self, keyed_df: DataFrame) -> DataFrame:
        """Return dispatched trips with their vehicle IDs, deduplicating only the assignments for those trips."""
        assignments = self.raw["trip_assignment"].join(
            keys_of(keyed_df, "trip_key"), "trip_key", "semi"
        )
        vehicles = deduplicate_assignments(assignments).select("trip_key", "vehicle_id")
        return materialize(keyed_df.join(vehicles, "trip_key"), "assigned")

    @staticmethod
    def _sessions(intervals: DataFrame, *extra_keys: str) -> DataFrame:
        keys = ["vehicle_id", *extra_keys]
        measures = ["trip_count", "session_miles"]
        sessions = merge_into_sessions(
            intervals, keys, "first_pickup_ts", "last_dropoff_ts", SESSION_GAP, measures
        )
        return sessions.withColumn("session_miles", remove_float_noise("session_miles"))
