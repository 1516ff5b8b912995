"""Rebuild the bronze, silver and legacy gold layers in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, max_by

from meterhouse.functions.numbers import sum_money
from meterhouse.models import conform, legacy
from meterhouse.operators.stacking import union_all
from meterhouse.plans.build import BuildResult, Model, TableResolver, build_models
from meterhouse.settings import DEFAULTS, Settings
from meterhouse.sources import lookups
from meterhouse.sources.raw import FLEETS, RawTables, trip_table
from meterhouse.sources.warehouse import Warehouse


def _define_domain_models(raw: RawTables, settings: Settings) -> list[Model]:
    def get_latest_vendor_names(_: TableResolver) -> DataFrame:
        latest_name = max_by("vendor_legal_name", "valid_from_date")
        return (
            raw["vendor_master"]
            .groupBy("vendor_id")
            .agg(latest_name.alias("vendor_name"))
        )

    def build_silver_trips(table: TableResolver) -> DataFrame:
        records = conform.conform({fleet: table(trip_table(fleet)) for fleet in FLEETS})
        return conform.deduplicate_trips(records, conform.SILVER_COLUMNS)

    return [
        Model("bronze", "yellow_tripdata", lambda _: raw["yellow_tripdata"]),
        Model("bronze", "green_tripdata", lambda _: raw["green_tripdata"]),
        Model(
            "bronze",
            "taxi_zone_lookup",
            lambda _: legacy.build_zone_lookup(raw["zone_master"]),
        ),
        Model(
            "bronze",
            "payment_type_ref",
            lambda _: legacy.select_payment_labels(lookups.payment_methods(raw.spark)),
        ),
        Model("bronze", "rate_code_ref", lambda _: lookups.rate_codes(raw.spark)),
        Model("bronze", "vendor_ref", get_latest_vendor_names),
        Model("silver", "trips", build_silver_trips, monthly_by="pickup_datetime"),
        Model(
            "silver",
            "zones",
            lambda table: legacy.build_silver_zones(table("taxi_zone_lookup")),
        ),
        Model("silver", "payment_types", lambda table: table("payment_type_ref")),
        Model("silver", "rate_codes", lambda table: table("rate_code_ref")),
        Model(
            "gold", "dim_zone", lambda table: legacy.build_gold_zones(table("zones"))
        ),
        Model(
            "gold",
            "mart_daily_zone_revenue",
            lambda table: legacy.daily_zone_revenue(
                table("trips"), table("zones"), settings.window
            ),
        ),
        Model(
            "gold",
            "mart_monthly_service_summary",
            lambda table: legacy.monthly_service_summary(
                table("trips"), table("payment_types"), settings.window
            ),
        ),
    ]


def _build_manifest_row(built: BuildResult) -> DataFrame:
    amount_columns = [
        name for name in ("total_amount", "total_revenue") if name in built.rows.columns
    ]
    return built.rows.agg(
        lit(built.model.layer).alias("layer"),
        lit(built.model.name).alias("table_name"),
        count("*").alias("row_count"),
        (
            sum_money(amount_columns[0]) if amount_columns else lit(None).cast("double")
        ).alias("control_total"),
    )


def domain_rebuild(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the three layers and return a manifest with each table's row count and revenue total.

    Every table is overwritten, so no data from an earlier or partial build remains. Business
    filters apply only in gold.
    """
    raw = RawTables(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for table_name in map(trip_table, FLEETS):
        warehouse.check_apart(f"bronze.{table_name}", raw.path(table_name))
    return union_all(
        map(
            _build_manifest_row,
            build_models(warehouse, _define_domain_models(raw, settings)),
        )
    )
