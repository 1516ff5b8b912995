"""Finance marts and the legacy gold tables they replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterhouse.functions.numbers import sum_money
from meterhouse.functions.trips import trip_month
from meterhouse.models import finance, legacy
from meterhouse.models.conform import flag_surviving_records
from meterhouse.quality import assertions, rules
from meterhouse.queries.inputs import Inputs
from meterhouse.settings import DEFAULTS, Settings
from meterhouse.sources import lookups
from meterhouse.sources.warehouse import Warehouse


def mart_daily_zone_revenue(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the primary finance mart: billable revenue by component per day and pickup zone."""
    table_name = "finance.mart_daily_zone_revenue"
    inputs = Inputs(spark, source_dir)
    zone_master = inputs["zone_master"]
    revenue = finance.daily_zone_revenue(
        inputs.trips(settings.window), zone_master, settings.window
    )
    checks = [
        rules.not_null("trip_date"),
        rules.not_null("total_revenue"),
        rules.references("pickup_location_id", zone_master, "location_id"),
    ]
    return Warehouse(spark, warehouse_dir).write(table_name, revenue, checks=checks)


def mart_zone_daypart_revenue(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate daily zone revenue by daypart, reporting the airport fee separately."""
    inputs = Inputs(spark, source_dir)
    return finance.zone_daypart_revenue(
        inputs.trips(settings.window), inputs["zone_master"], settings
    )


def mart_monthly_service_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish monthly volume, revenue and processor fees per fleet and payment method."""
    trips = Inputs(spark, source_dir).trips(settings.window)
    summary = finance.monthly_service_summary(
        trips, lookups.payment_methods(spark), settings.window
    )
    return Warehouse(spark, warehouse_dir).write(
        "finance.mart_monthly_service_summary", summary
    )


def mart_monthly_rate_plan_summary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the monthly service summary with an additional breakdown by rate plan."""
    trips = Inputs(spark, source_dir).trips(settings.window)
    return finance.monthly_rate_plan_summary(
        trips,
        lookups.payment_methods(spark),
        lookups.rate_plans(spark),
        settings.window,
    )


def mart_revenue_component_bridge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the revenue bridge from fare to total, with the unexplained residual as a separate line item."""
    inputs = Inputs(spark, source_dir)
    bridge = finance.revenue_component_bridge(
        inputs.trips(settings.window), inputs["zone_master"], settings.window
    )
    return Warehouse(spark, warehouse_dir).write(
        "finance.mart_revenue_component_bridge", bridge
    )


def finance_trip_reconciliation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a reconciliation of all ingested records to the finance revenue table, by disposition.

    This explains differences between the monthly trip counts of operations and finance. Unreported
    records are written to ``finance.excluded_records``, with identical records collapsed into one row with a count.
    """
    inputs = Inputs(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    window = settings.window
    dispositions = finance.classify_dispositions(
        flag_surviving_records(inputs.records()), inputs["zone_master"], window
    )
    warehouse.write(
        "finance.excluded_records",
        dispositions.where(col("disposition") != finance.REPORTED),
    )
    reconciliation = dispositions.groupBy(
        trip_month(), "service_type", "disposition"
    ).agg(
        F.sum("row_count").alias("row_count"),
        sum_money(col("total_amount") * col("row_count")).alias("total_amount"),
    )
    revenue = finance.daily_zone_revenue(
        inputs.trips(window), inputs["zone_master"], window
    )
    revenue_check = assertions.reported_revenue(revenue)
    return warehouse.write(
        "finance.trip_reconciliation", reconciliation, checks=[revenue_check]
    )


def fare_regime_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare charged surcharges with the regulated rate in effect to find meters with outdated rates."""
    return finance.fare_regime_variance(
        Inputs(spark, source_dir).trips(), lookups.fare_regimes(spark)
    )


def gold_daily_zone_revenue(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute legacy daily revenue per pickup zone, using current zone names and keeping unknown zones."""
    inputs = Inputs(spark, source_dir)
    zones = legacy.build_silver_zones(legacy.build_zone_lookup(inputs["zone_master"]))
    return legacy.daily_zone_revenue(
        inputs.trips(settings.window), zones, settings.window
    )


def gold_monthly_service_summary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute legacy monthly volume and revenue per fleet and payment label, keeping unknown codes."""
    labels = legacy.select_payment_labels(lookups.payment_methods(spark))
    return legacy.monthly_service_summary(
        Inputs(spark, source_dir).trips(settings.window), labels, settings.window
    )
