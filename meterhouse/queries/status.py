"""Queries on driver status events: intervals, shift occupancy and time spent per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.models import shifts, status
from meterhouse.quality import assertions, rules
from meterhouse.queries.inputs import Inputs
from meterhouse.settings import DEFAULTS, Settings
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Warehouse


def fct_status_interval(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the status interval fact table and report the number of intervals with a negative duration."""
    table_name = "core.fct_status_interval"
    inputs = Inputs(spark, source_dir)
    fact = status.build_interval_fact(
        inputs.intervals(), inputs["zone_master"], settings.bands
    )
    checks = [rules.forbid("negative_intervals", "is_negative_interval").as_report()]
    return Warehouse(spark, warehouse_dir).write(
        table_name, fact, "interval_date", checks
    )


def int_shift_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each shift's online time into occupied, idle, break and unaccounted time."""
    inputs = Inputs(spark, source_dir)
    return shifts.shift_occupancy(inputs["driver_shift"], inputs.intervals())


def agg_zone_occupancy_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the fleet's occupied, idle and break time by zone and hour."""
    inputs = Inputs(spark, source_dir)
    return status.aggregate_zone_hourly(inputs.intervals(), inputs["zone_master"])


def agg_zone_monthly(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish monthly zone utilisation, reconciled against the hourly aggregates."""
    table_name = "agg.agg_zone_monthly"
    inputs = Inputs(spark, source_dir)
    zone_master = inputs["zone_master"]
    intervals = materialize(
        inputs.intervals().select(*status.ZONE_TABLE_INPUT_COLUMNS), "intervals"
    )
    monthly = status.aggregate_zone_monthly(intervals, zone_master, settings.window)
    checks = [
        rules.unique("month_start_date", "zone_natural_key"),
        assertions.zone_monthly_hours(
            status.aggregate_zone_hourly(intervals, zone_master), settings.window
        ),
    ]
    return Warehouse(spark, warehouse_dir).write(table_name, monthly, checks=checks)


def approx_zone_monthly_distincts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish daily sketches per zone, then estimate distinct driver and vehicle counts using only the sketches."""
    inputs = Inputs(spark, source_dir)
    sketches = status.build_zone_daily_sketches(
        inputs["driver_status_event"],
        inputs["driver_shift"],
        inputs["zone_master"],
        settings.window,
    )
    return status.estimate_zone_distinct_counts(
        Warehouse(spark, warehouse_dir).write("agg.zone_day_sketches", sketches)
    )
