"""Replay the load history into a narrow trip fact to show the result of each load strategy.

Scheduled loads of the full fact use the same ``StoredTripFact``, one run at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.trips import trip_key
from meterhouse.models.trips import build_trip_fact
from meterhouse.models.weather import WEATHER_COLUMNS
from meterhouse.plans.stored_fact import StoredTripFact
from meterhouse.queries.inputs import Inputs
from meterhouse.settings import DEFAULTS, Settings
from meterhouse.sources.warehouse import Warehouse, repartition_by_day

# Default cutoff dates for splitting the load history into batches.
REPLAY_CUTOFFS = (date(2024, 3, 15), date(2024, 5, 15))


def fct_trip_incremental(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = REPLAY_CUTOFFS,
    full_refresh: bool = False,
) -> DataFrame:
    """Load the trip fact incrementally, using the latest stored pickup as the watermark.

    Runs once per cutoff on the records loaded before it, then once on all records. ``load_run`` identifies
    the run that wrote each row. ``full_refresh`` makes the first run discard the existing trips.
    """
    trip_columns = (
        "trip_key",
        "service_type_key",
        "pickup_datetime",
        "pickup_date",
        "pickup_zone_key",
        "dropoff_zone_key",
    )
    columns = (
        *trip_columns,
        "shift_id",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "is_billable",
    )
    inputs = Inputs(spark, source_dir)
    table = Warehouse(spark, warehouse_dir).merged("replay.fct_trip_incremental")
    fact = StoredTripFact(table, inputs, columns=columns)
    for run_index, cutoff in enumerate([*cutoffs, None]):
        fact.load_newer(
            inputs.records_loaded(before=cutoff), full_refresh and run_index == 0
        )
    return table.read().select(*columns, "load_run")


def fct_trip_late_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Upsert loads into the trip fact by key, so that late-arriving and re-sent trips need no full refresh.

    The records are split at the cutoffs into batches numbered from 1. Each row includes the first
    batch that contained its trip, and the batch and source file of the record kept by deduplication.
    """
    trip_columns = ("trip_key", "service_type_key", "pickup_date", "pickup_zone_key")
    columns = (
        *trip_columns,
        "passenger_count",
        "fare_amount",
        "tip_amount",
        "airport_fee",
        "total_amount",
    )
    inputs = Inputs(spark, source_dir)
    table = Warehouse(spark, warehouse_dir).merged("replay.fct_trip_merged")
    fact = StoredTripFact(table, inputs, columns=columns)
    for batch_id, (since, before) in enumerate(pairwise([None, *cutoffs, None]), 1):
        fact.merge(inputs.records_loaded(since, before), batch_id)
    return table.read().selectExpr(
        *columns, "_source_file AS source_file", "first_batch", "kept_batch"
    )


def fct_trip_weather_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill daily weather on a stored trip fact, creating the table first if it doesn't exist.

    The created table has every fact column that doesn't depend on dispatch data or the vendor master.
    """
    table_name = "replay.fct_trip_weather"
    inputs = Inputs(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.merged(table_name).exists:
        trips = repartition_by_day(
            inputs.trips().drop("trip_key"), "pickup_datetime"
        ).select(trip_key(), "*")
        warehouse.write(
            table_name,
            build_trip_fact(trips, inputs["zone_master"], None, settings),
            "pickup_date",
            is_arranged=True,
        )
    fact = StoredTripFact(warehouse.merged(table_name), inputs, settings)
    fact.backfill_weather()
    return fact.table.read().select(
        "trip_key", "pickup_date", "total_amount", *WEATHER_COLUMNS
    )
