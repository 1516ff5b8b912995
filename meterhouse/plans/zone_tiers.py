"""Apply demand tier changes to a stored copy of the zone master as SCD Type 2 updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.models.zones import compute_demand_tiers
from meterhouse.operators.versions import VALID_FROM, VALID_TO, apply_scd2_changes
from meterhouse.queries.inputs import Inputs
from meterhouse.settings import DEFAULTS, Settings
from meterhouse.sources.warehouse import Warehouse


def zone_master_scd2_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute each zone's demand tier from the trips in the window, effective from the window's end.

    When a tier changes, the current version is closed and a new one inserted in the same commit.
    Returns the full zone master, with the merge action for each version in the ``change`` column.
    """
    inputs = Inputs(spark, source_dir)
    master_table = Warehouse(spark, warehouse_dir).merged("master.zone_master")
    if not master_table.exists:
        master_table.replace(inputs["zone_master"])
    versions = master_table.read().drop("change")
    tiers = compute_demand_tiers(
        versions, inputs.trip_outlines(settings.window), settings.window
    )
    master_table.replace(
        apply_scd2_changes(versions, tiers, "location_id", settings.window.end)
    )
    return master_table.read().select(
        "location_id",
        VALID_FROM,
        VALID_TO,
        "source_version",
        "zone_label",
        "demand_tier",
        "change",
    )
