"""Registry of the batch and streaming jobs that run on a directory of raw tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from meterhouse.plans import (
    audit,
    domain,
    fleet_activity,
    nightly,
    refresh,
    restatement,
    source_audit,
    trip_loads,
    zone_tiers,
)
from meterhouse.queries import (
    activity,
    demand,
    dimensions,
    finance,
    fleet,
    learning,
    quality,
    staging,
    status,
    trips,
)
from meterhouse.streaming.job import StreamJob
from meterhouse.streaming.lateness import EventLateness
from meterhouse.streaming.status import StatusIntervals, ZoneOccupancy
from meterhouse.streaming.trips import (
    DailyZoneRevenue,
    ShiftSessions,
    TripAttribution,
    TripUpsert,
)

_QUERY_MODULES = (
    staging,
    trips,
    dimensions,
    finance,
    demand,
    status,
    fleet,
    activity,
    quality,
    learning,
)
_PLAN_MODULES = (
    domain,
    nightly,
    refresh,
    source_audit,
    audit,
    trip_loads,
    restatement,
    zone_tiers,
    fleet_activity,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_QUERY_MODULES, *_PLAN_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
}

_TRIP_STREAMS = (TripUpsert, DailyZoneRevenue, TripAttribution, ShiftSessions)
_EVENT_STREAMS = (StatusIntervals, ZoneOccupancy, EventLateness)

STREAMS: dict[str, type[StreamJob]] = {
    job.name: job for job in (*_TRIP_STREAMS, *_EVENT_STREAMS)
}
