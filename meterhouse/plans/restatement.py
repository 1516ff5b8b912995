"""Restate the published finance table and report the differences."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.clock import DateRange
from meterhouse.models import finance
from meterhouse.models.conform import deduplicate_trips
from meterhouse.queries.inputs import Inputs
from meterhouse.settings import DEFAULTS, Settings
from meterhouse.sources.warehouse import Warehouse

PUBLISHED_TABLE = "finance.published_daily_zone_revenue"
FIRST_PUBLISHED_TABLE = "finance.first_daily_zone_revenue"


def finance_window_restatement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
    first_published: date = date(2024, 6, 15),
    restate_from: date = date(2023, 1, 1),
) -> DataFrame:
    """Restate daily zone revenue using all loads and a wider window, and return the differences.

    If nothing is published yet, the original version is built from the records loaded before
    ``first_published``, using the configured window. The restated version's window starts at
    ``restate_from``. It overwrites the published table in a single commit and is compared with the
    original version, which is stored in a separate table so that reruns return the same diff.
    """
    inputs = Inputs(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    zone_master = inputs["zone_master"]
    window = settings.window
    if not warehouse.merged(PUBLISHED_TABLE).exists:
        original_records = inputs.records_loaded(before=first_published).where(
            window.holds_time("pickup_datetime")
        )
        warehouse.write(
            PUBLISHED_TABLE,
            finance.daily_zone_revenue(
                deduplicate_trips(original_records), zone_master, window
            ),
        )
    if not warehouse.merged(FIRST_PUBLISHED_TABLE).exists:
        warehouse.write(FIRST_PUBLISHED_TABLE, warehouse.read(PUBLISHED_TABLE))
    restated_window = DateRange(restate_from, window.end)
    restated_df = warehouse.write(
        PUBLISHED_TABLE,
        finance.daily_zone_revenue(
            inputs.trips(restated_window), zone_master, restated_window
        ),
    )
    return finance.diff_daily_zone_revenue(
        warehouse.read(FIRST_PUBLISHED_TABLE), restated_df
    )
