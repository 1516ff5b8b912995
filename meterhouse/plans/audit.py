"""Standalone job that runs the cross-model assertions and persists the violating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from meterhouse.functions.numbers import or_zero
from meterhouse.models import shifts, status, trips
from meterhouse.operators.stacking import union_all
from meterhouse.plans.build import run_concurrently
from meterhouse.quality import assertions
from meterhouse.quality.rules import Rule
from meterhouse.queries.inputs import Inputs
from meterhouse.settings import DEFAULTS, Settings
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Warehouse


def warehouse_assertions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the models under test, run all seven assertions and report which pass.

    Each assertion's violating rows are written to the table ``violations.<assertion>``.
    """
    inputs = Inputs(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    zone_master = inputs["zone_master"]
    window = settings.window
    trip_fact = trips.build_trip_fact(
        inputs.attributed_trips(), zone_master, inputs["vendor_master"], settings
    )
    interval_columns = (
        "shift_id",
        "is_negative_interval",
        *status.ZONE_TABLE_INPUT_COLUMNS,
    )
    intervals = materialize(inputs.intervals().select(*interval_columns), "intervals")
    zone_monthly = status.aggregate_zone_monthly(intervals, zone_master, window)
    checks = [
        (trip_fact, assertions.trip_rowcount(inputs.trip_outlines())),
        (trips.enrich_trips(inputs.trips()), assertions.AIRPORT_FEE_ONLY_ON_YELLOW),
        (intervals, assertions.NEGATIVE_INTERVALS),
        (zone_master, assertions.zone_version_overlap("location_id")),
        (
            shifts.shift_occupancy(inputs["driver_shift"], intervals),
            assertions.SHIFT_TIME_BUDGET,
        ),
        (
            zone_monthly,
            assertions.zone_monthly_hours(
                status.aggregate_zone_hourly(intervals, zone_master), window
            ),
        ),
        (zone_monthly, assertions.ZONE_MONTHLY_RATE),
    ]

    def run_check(check: tuple[DataFrame, Rule]) -> DataFrame:
        model_df, rule = check
        violation_count = or_zero(F.sum(rule.counted_by or lit(1)))
        return warehouse.write(
            f"violations.{rule.name}", rule.violations(model_df)
        ).agg(
            lit(rule.name).alias("assertion"),
            violation_count.alias("violations"),
            lit(rule.allowed).cast("long").alias("allowed"),
            (violation_count <= rule.allowed).alias("passed"),
        )

    return union_all(run_concurrently(spark, run_check, checks))
