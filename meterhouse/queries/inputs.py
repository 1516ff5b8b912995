"""Shared query inputs derived from the raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterhouse.functions.clock import DateRange, timestamp_ntz_literal
from meterhouse.models import activity, conform, status
from meterhouse.models.conform import TIME_COLUMNS, TRIP_COLUMNS
from meterhouse.sources.raw import DISPATCHED_FLEETS, FLEETS, RawTables, trip_table
from meterhouse.sources.scratch import materialize


class Inputs(RawTables):
    """Access to the raw tables and the base transformations shared by queries.

    All records of a trip have the same pickup time to the second, so the ``window`` filter is
    pushed down to the scan, before deduplication.
    """

    def records(
        self, window: DateRange | None = None, fleets: Sequence[str] = FLEETS
    ) -> DataFrame:
        """Return conformed meter records, including duplicates."""
        records = conform.conform({fleet: self[trip_table(fleet)] for fleet in fleets})
        return (
            records.where(window.holds_time("pickup_datetime")) if window else records
        )

    def records_loaded(
        self, since: date | None = None, before: date | None = None
    ) -> DataFrame:
        """Return conformed records loaded between ``since`` (inclusive) and ``before`` (exclusive)."""
        records = self.records()
        loaded_at = col("_loaded_at")
        if since:
            records = records.where(loaded_at >= timestamp_ntz_literal(since))
        return (
            records.where(loaded_at < timestamp_ntz_literal(before))
            if before
            else records
        )

    def trips(self, window: DateRange | None = None) -> DataFrame:
        """Return deduplicated trips with all columns."""
        return conform.deduplicate_trips(self.records(window))

    def trip_outlines(self, window: DateRange | None = None) -> DataFrame:
        """Return deduplicated trips for queries that only count by time, zone, vendor or fleet."""
        return conform.trip_outlines(self.records(window))

    def metered_trips(self, window: DateRange | None = None) -> DataFrame:
        """Return deduplicated trips for queries that also need distance or total amount."""
        return conform.deduplicate_trips(
            self.records(window), conform.NATURAL_KEY_COLUMNS
        )

    def assignments(self, trip_keys: DataFrame | None = None) -> DataFrame:
        """Return dispatch assignments, optionally filtered to the given trip keys."""
        assignments = self["trip_assignment"]
        return (
            assignments
            if trip_keys is None
            else assignments.join(trip_keys, "trip_key", "semi")
        )

    def attributed_trips(
        self, window: DateRange | None = None, columns: Sequence[str] = TRIP_COLUMNS
    ) -> DataFrame:
        """Return one row per trip with the given columns, plus assignment columns where available."""
        return conform.attributed_trips(
            self.records(window), self["trip_assignment"], columns
        )

    def assigned_trips(
        self, window: DateRange | None = None, columns: Sequence[str] = TRIP_COLUMNS
    ) -> DataFrame:
        """Return only trips assigned by dispatch, with the given columns plus assignment columns."""
        return conform.assigned_trips(
            self.records(window), self["trip_assignment"], columns
        )

    def fleet_trips(
        self, *columns: str, candidates_of: DateRange | None = None
    ) -> DataFrame:
        """Materialize the operator's own trips for reuse, with the trip key, timestamps and given columns.

        Columns may come from the trip or its assignment. ``candidates_of`` restricts the result
        to trips in that date range with valid timestamps.
        """
        records = self.records(candidates_of, DISPATCHED_FLEETS)
        trip_columns = [
            *TIME_COLUMNS,
            *(name for name in columns if name in TRIP_COLUMNS),
        ]
        trips = conform.assigned_trips(records, self["trip_assignment"], trip_columns)
        if candidates_of:
            trips = trips.where(activity.is_candidate(candidates_of))
        return materialize(trips.select("trip_key", *columns, *TIME_COLUMNS), "trips")

    def intervals(self) -> DataFrame:
        """Return one interval per status event that belongs to a known shift."""
        return status.close_intervals(
            status.open_intervals(self["driver_status_event"]), self["driver_shift"]
        )
