"""Dimensions, shift facts, rollups and scorecards for the operator's fleet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from meterhouse.models import fleet, rollups, scorecards, shifts
from meterhouse.quality import rules
from meterhouse.queries.inputs import Inputs
from meterhouse.queries.status import int_shift_occupancy
from meterhouse.settings import DEFAULTS, Settings
from meterhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def dim_garage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the garage dimension with bay and vehicle counts."""
    return fleet.garage_dimension(Inputs(spark, source_dir)["fleet_vehicle"])


def dim_driver(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the current-state driver dimension with tenure, home garage and lease terms."""
    drivers = Inputs(spark, source_dir)["fleet_driver"]
    return fleet.driver_dimension(
        drivers, dim_garage(spark, source_dir), settings.as_of
    ).drop(*fleet.DRIVER_DETAILS)


def dim_vehicle(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the current-state vehicle dimension with garage size and maintenance totals."""
    inputs = Inputs(spark, source_dir)
    garages = dim_garage(spark, source_dir)
    vehicles = fleet.vehicle_dimension(
        inputs["fleet_vehicle"], garages, inputs["maintenance_event"], settings.as_of
    )
    return vehicles.drop(*fleet.VEHICLE_DETAILS)


def fct_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the maintenance fact table with each repair's end date and the vehicle's garage."""
    inputs = Inputs(spark, source_dir)
    return fleet.maintenance_fact(inputs["maintenance_event"], inputs["fleet_vehicle"])


def downtime_daily_expand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute downtime days per vehicle and month, counting days with overlapping repairs once."""
    return fleet.monthly_availability(Inputs(spark, source_dir)["maintenance_event"])


def int_shift_economics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute revenue and cost per shift. Unlike the shift fact table, this does not require status events."""
    inputs = Inputs(spark, source_dir)
    trips = inputs.assigned_trips(columns=shifts.REVENUE_INPUT_COLUMNS)
    return shifts.shift_economics(inputs["driver_shift"], trips, inputs["fleet_driver"])


def _build_shift_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return shifts.build_shift_fact(
        int_shift_economics(spark, source_dir), int_shift_occupancy(spark, source_dir)
    )


def fct_shift(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the shift fact table, combining financial and occupancy metrics.

    Shifts with an unknown driver or vehicle stay in the fact table, and are reported in the log
    and in ``violations.unlisted_shifts``.
    """
    table_name = "core.fct_shift"
    inputs = Inputs(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    stored_shifts = warehouse.write(
        table_name,
        _build_shift_fact(spark, source_dir),
        checks=[rules.unique("shift_id")],
    )
    orphan_shifts = shifts.unlisted_shifts(
        inputs["driver_shift"], inputs["fleet_driver"], inputs["fleet_vehicle"]
    )
    if orphan_count := warehouse.write(
        "violations.unlisted_shifts", orphan_shifts
    ).count():
        log.warning(
            "%s has %d shifts with an unknown driver or vehicle",
            table_name,
            orphan_count,
        )
    return stored_shifts.drop(*shifts.SHIFT_DETAIL_COLUMNS)


def agg_driver_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate hours, revenue, cost and margin by driver and day."""
    return rollups.driver_daily(
        _build_shift_fact(spark, source_dir), Inputs(spark, source_dir)["fleet_driver"]
    )


def agg_driver_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate hours, revenue, cost and margin by driver and week for weekly shift bidding."""
    return rollups.driver_weekly(
        _build_shift_fact(spark, source_dir), Inputs(spark, source_dir)["fleet_driver"]
    )


def agg_driver_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up daily driver metrics by month, with lease cost and margin."""
    return rollups.driver_monthly(agg_driver_daily(spark, source_dir))


def agg_vehicle_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate utilisation by vehicle and day."""
    return rollups.vehicle_daily(
        _build_shift_fact(spark, source_dir), Inputs(spark, source_dir)["fleet_vehicle"]
    )


def agg_vehicle_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate utilisation by vehicle and month, excluding repair days from available days."""
    return rollups.vehicle_monthly(
        agg_vehicle_daily(spark, source_dir),
        Inputs(spark, source_dir)["maintenance_event"],
    )


def agg_garage_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate daily garage metrics for depot managers: vehicles active and in maintenance, hours and revenue."""
    inputs = Inputs(spark, source_dir)
    vehicle_daily = agg_vehicle_daily(spark, source_dir)
    return rollups.garage_daily(
        vehicle_daily, inputs["maintenance_event"], inputs["fleet_vehicle"]
    )


def agg_garage_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate monthly garage metrics for depot managers: activity, revenue, downtime and bay utilisation."""
    return rollups.garage_monthly(
        agg_vehicle_monthly(spark, source_dir), dim_garage(spark, source_dir)
    )


def mart_driver_scorecard(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish drivers ranked by revenue per online hour, fleet-wide and within their garage."""
    table_name = "ops.mart_driver_scorecard"
    scorecard = scorecards.driver_scorecard(
        agg_driver_monthly(spark, source_dir), settings.ranking_floor_hours
    )
    return Warehouse(spark, warehouse_dir).write(
        table_name, scorecard, checks=[rules.unique("driver_key")]
    )


def mart_vehicle_scorecard_monthly(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank vehicles within each month using the same method as the driver scorecard."""
    return scorecards.vehicle_scorecard(
        agg_vehicle_monthly(spark, source_dir), settings.ranking_floor_hours
    )


def mart_vehicle_utilisation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each vehicle's utilisation and net earnings over the whole period."""
    table_name = "ops.mart_vehicle_utilisation"
    totals = scorecards.vehicle_utilisation(
        agg_vehicle_monthly(spark, source_dir), dim_vehicle(spark, source_dir)
    )
    return Warehouse(spark, warehouse_dir).write(
        table_name, totals, checks=[rules.unique("vehicle_key")]
    )
