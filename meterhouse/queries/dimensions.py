"""Dimension tables: dates, zones, vendors, code lookups and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.models import dimensions, finance, zones
from meterhouse.quality import rules
from meterhouse.queries.inputs import Inputs
from meterhouse.settings import DEFAULTS, Settings
from meterhouse.sources import lookups, seeds
from meterhouse.sources.warehouse import Warehouse


def dim_date(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the date dimension with holiday and working-day flags and daily trip counts."""
    trips = Inputs(spark, source_dir).trip_outlines(settings.calendar)
    return dimensions.date_dimension(trips, settings.calendar, settings.holidays).drop(
        *dimensions.HOLIDAY_LABELS
    )


def dim_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the zone dimension: one row per version, with a stable key and a point-of-interest summary."""
    inputs = Inputs(spark, source_dir)
    return zones.build_zone_dimension(inputs["zone_master"], inputs["zone_poi"]).drop(
        *zones.ZONE_DETAIL_COLUMNS
    )


def int_zone_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each zone's current attributes with its points of interest rolled up."""
    inputs = Inputs(spark, source_dir)
    return zones.get_current_zone_attributes(inputs["zone_master"], inputs["zone_poi"])


def bridge_poi_revenue_allocation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate zone revenue to points of interest by weight to avoid double counting."""
    inputs = Inputs(spark, source_dir)
    bridge = zones.build_poi_bridge(inputs["zone_poi"])
    return zones.allocate_poi_revenue(
        bridge, inputs.metered_trips(settings.window), settings.window
    )


def dim_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the vendor dimension: one row per version, with a stable key and a count of matching trips."""
    inputs = Inputs(spark, source_dir)
    return dimensions.vendor_dimension(inputs["vendor_master"], inputs.trip_outlines())


def dim_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the payment method dimension with settlement terms and trip counts."""
    return dimensions.with_trip_count(
        lookups.payment_methods(spark),
        Inputs(spark, source_dir).trips(),
        "payment_type",
    )


def dim_rate_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the rate plan dimension with pricing and trip counts."""
    return dimensions.with_trip_count(
        lookups.rate_plans(spark), Inputs(spark, source_dir).trips(), "rate_code_id"
    )


def dim_service_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the service type dimension with each fleet's hailing rights and trip count."""
    trips = Inputs(spark, source_dir).trip_outlines()
    return dimensions.with_trip_count(
        lookups.service_types(spark), trips, "service_type"
    )


def dim_fare_regime(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the fare regime dimension with surcharge rates, effective dates and trip counts."""
    regimes = finance.fare_regime_dimension(
        Inputs(spark, source_dir).trips(), lookups.fare_regimes(spark)
    )
    checks = rules.primary_key("fare_regime_key")
    return Warehouse(spark, warehouse_dir).write(
        "core.dim_fare_regime", regimes, checks=checks
    )


def load_seed_bands(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    seeds_dir: str | None = None,
) -> DataFrame:
    """Validate and publish the four analyst-maintained band seed tables, and return their trip coverage."""
    seed_tables = seeds.read_seeds(spark, seeds_dir)
    bands = seeds.validate_bands(seed_tables)
    warehouse = Warehouse(spark, warehouse_dir)
    for seed_name, seed_df in seed_tables.items():
        warehouse.write(f"seeds.{seed_name}_bands", seed_df)
    return dimensions.band_coverage(Inputs(spark, source_dir).metered_trips(), bands)
