"""Rebuild the dispatch tables from trips alone, for fleets without usable telematics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from meterhouse.models import activity
from meterhouse.models.conform import TIME_COLUMNS, ZONE_COLUMNS
from meterhouse.operators.joins import salted_join
from meterhouse.quality import rules
from meterhouse.queries.inputs import Inputs
from meterhouse.settings import DEFAULTS, Settings
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Warehouse

TRIP_INSIDE_SHIFT = rules.forbid(
    "trip_inside_shift",
    "(shift_start_ts <= pickup_datetime AND dropoff_datetime <= shift_end_ts) IS NOT TRUE",
)


def fleet_activity_rebuild(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the shift, trip assignment and status event tables of the ``activity`` layer.

    Trips are sessionized by vehicle, and each session becomes a shift. Returns the shifts with their
    break and event counts.
    """
    inputs = Inputs(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    candidates = inputs.fleet_trips(
        "vehicle_id", *ZONE_COLUMNS, "trip_distance", candidates_of=settings.window
    )
    trips = materialize(activity.sessionize(candidates), "sessions")
    sessions = materialize(activity.aggregate_sessions(trips), "spans")

    shifts = warehouse.write("activity.shift", activity.assign_shift_ids(sessions))
    assigned_trips = salted_join(trips, shifts, ["vehicle_id", "shift_seq"], "trip_key")
    assignment_columns = (
        "trip_key",
        "shift_id",
        "vehicle_id",
        *TIME_COLUMNS,
        *ZONE_COLUMNS,
    )
    inside_shift_rule = TRIP_INSIDE_SHIFT.on(
        lambda df: salted_join(df, shifts, ["shift_id"], "trip_key", "left")
    )
    assignments = warehouse.write(
        "activity.trip_assignment",
        assigned_trips.select(*assignment_columns),
        checks=[inside_shift_rule],
    )
    events = warehouse.write(
        "activity.status_event", activity.derive_status_events(shifts, assignments)
    )

    event_counts = events.groupBy("shift_id").agg(
        count_if(col("status_code") == "BREAK").alias("break_count"),
        count("*").alias("event_count"),
    )
    return shifts.join(event_counts, "shift_id")
