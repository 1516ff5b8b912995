"""Finance models. A billable trip has a positive total and a pickup within the reporting window."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    explode,
    inline,
    isnull,
    lit,
    struct,
    trunc,
    when,
)

from meterhouse.functions import alias_columns
from meterhouse.functions import trips as trip
from meterhouse.functions.clock import DateRange, date_literal
from meterhouse.functions.numbers import (
    add_up,
    or_zero,
    safe_divide,
    round_to_cents,
    total,
    sum_money,
    round_two_decimals,
)
from meterhouse.models.zones import with_zone_as_of, zone_name
from meterhouse.operators.versions import VALID_FROM, VALID_TO, is_current, join_as_of
from meterhouse.settings import Settings
from meterhouse.sources.raw import FLEETS

# Disposition of records included in the finance revenue table.
REPORTED = "reported"

_VOLUME_COLUMNS = ("trip_count", "total_miles", "total_revenue", "avg_fare")

# Maps each regulated fare component to the trip column holding the charged amount.
_REGULATED_CHARGES = {
    "improvement_surcharge": "improvement_surcharge",
    "mta_tax": "mta_tax",
    "congestion_surcharge": "congestion_surcharge",
    "airport_access_fee": "airport_fee",
}


def filter_billable_trips(trips: DataFrame, window: DateRange) -> DataFrame:
    """Filter to billable trips in the reporting window and add ``trip_date``."""
    billable_trips = trips.where(
        window.holds_time("pickup_datetime") & trip.is_billable()
    )
    return billable_trips.withColumn("trip_date", trip.pickup_date())


def _revenue_aggregates() -> list[Column]:
    return [
        F.count("*").alias("trip_count"),
        total("fare_amount").alias("fare_revenue"),
        total("tip_amount").alias("tip_revenue"),
        total(add_up(*trip.SURCHARGES)).alias("surcharge_revenue"),
        total("tolls_amount").alias("toll_revenue"),
    ]


def monthly_volume(trips: DataFrame, window: DateRange, *extra_keys: str) -> DataFrame:
    """Aggregate billable trip count, miles and revenue by month, fleet and ``extra_keys``."""
    return (
        filter_billable_trips(trips, window)
        .groupBy(trip.trip_month(), "service_type", *extra_keys)
        .agg(
            F.count("*").alias("trip_count"),
            total("trip_distance").alias("total_miles"),
            total("total_amount").alias("total_revenue"),
            avg("total_amount").alias("avg_fare"),
        )
    )


def daily_zone_revenue(
    trips: DataFrame, zone_master: DataFrame, window: DateRange
) -> DataFrame:
    """Aggregate revenue components by day and pickup zone, with zone attributes as of that day.

    Trips are aggregated before the zone master join, so even a hot zone contributes only one row per day.
    """
    revenue = (
        filter_billable_trips(trips, window)
        .groupBy("trip_date", "pickup_location_id")
        .agg(*_revenue_aggregates(), total("total_amount").alias("total_revenue"))
    )
    attributes = (col("borough_name").alias("borough"), zone_name(), "reporting_region")
    keys = revenue.columns[:2]
    measures = revenue.columns[2:]
    enriched = with_zone_as_of(revenue, zone_master, *attributes, day="trip_date")
    return enriched.select(*keys, "borough", "zone_name", "reporting_region", *measures)


def zone_daypart_revenue(
    trips: DataFrame, zone_master: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate revenue by day, pickup zone and daypart, with a separate airport fee column."""
    daypart = settings.bands.daypart_code(trip.pickup_hour()).alias("daypart_code")
    revenue = (
        filter_billable_trips(trips, settings.window)
        .groupBy("trip_date", "pickup_location_id", daypart)
        .agg(
            *_revenue_aggregates(),
            total(or_zero("airport_fee")).alias("airport_fee_revenue"),
            total("total_amount").alias("total_revenue"),
        )
    )
    return with_zone_as_of(revenue, zone_master, day="trip_date")


def monthly_service_summary(
    trips: DataFrame, payment_methods: DataFrame, window: DateRange
) -> DataFrame:
    """Summarize volume, revenue and estimated processor fees by month, fleet and known payment method."""
    return (
        monthly_volume(trips, window, "payment_type")
        .join(payment_methods, "payment_type")
        .select(
            "trip_month",
            "service_type",
            "payment_method_name",
            "settlement_class",
            "counts_as_revenue",
            *_VOLUME_COLUMNS,
            (col("total_revenue") * col("processor_fee_pct")).alias(
                "est_processor_fees"
            ),
        )
    )


def monthly_rate_plan_summary(
    trips: DataFrame,
    payment_methods: DataFrame,
    rate_plans: DataFrame,
    window: DateRange,
) -> DataFrame:
    """Break down the monthly service summary by rate plan, keeping rows with unknown rate codes."""
    code_columns = ("payment_type", "rate_code_id")
    return (
        monthly_volume(trips, window, *code_columns)
        .join(payment_methods, "payment_type")
        .join(rate_plans, "rate_code_id", "left")
        .select(
            "trip_month",
            "service_type",
            *code_columns,
            "pricing_model",
            "is_airport_plan",
            *_VOLUME_COLUMNS,
        )
    )


def revenue_component_bridge(
    trips: DataFrame, zone_master: DataFrame, window: DateRange
) -> DataFrame:
    """Build the fare-to-total revenue bridge by month, fleet and borough, with one row per component.

    Any unexplained amount goes in a residual row, so the rows reconcile to the total.
    """
    components = {
        "c_fare": "fare_amount",
        "c_tip": "tip_amount",
        "c_tolls": "tolls_amount",
        "c_extra": "extra",
        "c_mta_tax": "mta_tax",
        "c_improvement": "improvement_surcharge",
        "c_congestion": "congestion_surcharge",
        "c_airport_fee": or_zero("airport_fee"),
    }
    components["c_residual"] = col("total_amount") - add_up(*components.values())
    id_columns = [
        "trip_month",
        "service_type_key",
        "borough_name",
        "trip_count",
        "total_amount",
    ]
    return (
        with_zone_as_of(
            filter_billable_trips(trips, window),
            zone_master,
            "borough_name",
            day="trip_date",
        )
        .groupBy(
            trip.trip_month(),
            col("service_type").alias("service_type_key"),
            "borough_name",
        )
        .agg(
            F.count("*").alias("trip_count"),
            sum_money("total_amount").alias("total_amount"),
            *(sum_money(amount).alias(name) for name, amount in components.items()),
        )
        .unpivot(id_columns, list(components), "component_name", "component_amount")
        .where(col("component_amount").isNotNull())
        .select(
            *id_columns,
            "component_name",
            array_position(lit(list(components)), col("component_name"))
            .cast("int")
            .alias("component_order"),
            "component_amount",
            safe_divide("component_amount", "total_amount").alias("component_share"),
        )
    )


def _count_regulated_charges(trips: DataFrame) -> DataFrame:
    """Count trips by day, fleet, regulated component and charged ``amount``, for positive amounts only."""
    # Surcharge combinations have low cardinality, so aggregate before unpivoting.
    return (
        trips.groupBy(
            trip.pickup_date(), "service_type", *alias_columns(_REGULATED_CHARGES)
        )
        .count()
        .unpivot(
            ["pickup_date", "service_type", "count"],
            list(_REGULATED_CHARGES),
            "fare_component",
            "amount",
        )
        .where("amount > 0")
    )


def _explode_regime_fleets() -> Column:
    fleets = when(col("applies_to_fleet") == "all", lit(list(FLEETS))).otherwise(
        array("applies_to_fleet")
    )
    return explode(fleets).alias("service_type")


def fare_regime_dimension(trips: DataFrame, fare_regimes: DataFrame) -> DataFrame:
    """Return each fare regime with a current flag and the count of trips charged any positive amount under it."""
    regimes = fare_regimes.withColumnRenamed("regime_code", "fare_regime_key")
    periods = regimes.select(
        _explode_regime_fleets(),
        "fare_component",
        VALID_FROM,
        VALID_TO,
        "fare_regime_key",
    )
    charges = join_as_of(
        _count_regulated_charges(trips),
        periods,
        ["service_type", "fare_component"],
        "pickup_date",
    )
    trip_counts = charges.groupBy("fare_regime_key").agg(
        F.sum("count").alias("trip_count")
    )
    flagged = regimes.withColumn("is_current_regime", is_current())
    return flagged.join(trip_counts, "fare_regime_key", "left").fillna(0, "trip_count")


def fare_regime_variance(trips: DataFrame, fare_regimes: DataFrame) -> DataFrame:
    """Compute monthly variance between charged surcharges and the fleet's rate as of the pickup date.

    A mid-month rate change produces one row per rate for that month.
    """
    valid_to = (
        when(is_current(), date_literal(date.max))
        .otherwise(col(VALID_TO))
        .alias(VALID_TO)
    )
    rates = fare_regimes.select(
        _explode_regime_fleets(), "fare_component", VALID_FROM, valid_to, "rate_amount"
    )
    count = col("count")
    amount = col("amount")
    rate = col("rate_amount")
    return (
        join_as_of(
            _count_regulated_charges(trips),
            rates,
            ["service_type", "fare_component"],
            "pickup_date",
        )
        .groupBy(
            trunc("pickup_date", "month").alias("trip_month"),
            "service_type",
            "fare_component",
            rate,
        )
        .agg(
            F.sum(count).alias("charge_count"),
            F.sum(when(round_two_decimals(amount) < rate, count).otherwise(0)).alias(
                "under_count"
            ),
            F.sum(when(round_two_decimals(amount) > rate, count).otherwise(0)).alias(
                "over_count"
            ),
            total(amount * count).alias("charged_amount"),
        )
        .withColumn(
            "variance_amount",
            round_to_cents(col("charged_amount") - rate * col("charge_count")),
        )
    )


def classify_dispositions(
    flagged_records: DataFrame, zone_master: DataFrame, window: DateRange
) -> DataFrame:
    """Classify ``flag_surviving_records`` output into one row per record and disposition, with its ``row_count``."""
    amount = col("total_amount")
    survivor_disposition = (
        when(~window.holds_time("pickup_datetime"), "outside_window")
        .when(amount.isNull(), "missing_total")
        .when(amount < 0, "refund")
        .when(amount == 0, "zero_total")
        .when(isnull("has_zone"), "no_zone")
        .otherwise(REPORTED)
    )
    survivor_count = col("stands").cast("long")
    disposition_counts = (
        (survivor_disposition, survivor_count),
        (lit("repeat"), col("copies") - survivor_count),
    )
    disposition_array = array(
        *(
            struct(disposition.alias("disposition"), count.alias("row_count"))
            for disposition, count in disposition_counts
        )
    )
    dated_records = flagged_records.select("*", trip.pickup_date())
    enriched = with_zone_as_of(
        dated_records, zone_master, lit(True).alias("has_zone"), how="left"
    )
    return enriched.select(
        *flagged_records.drop("stands", "copies").columns, inline(disposition_array)
    ).where("row_count > 0")


def diff_daily_zone_revenue(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two versions of the daily zone revenue table, labeling rows as added, unchanged or restated."""
    join_keys = ["trip_date", "pickup_location_id"]

    def select_measures(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            *join_keys,
            f"trip_count AS {prefix}_trip_count",
            f"total_revenue AS {prefix}_revenue",
        )

    revenue_change = round_to_cents(or_zero("new_revenue") - or_zero("old_revenue"))
    is_unchanged = col("old_trip_count").eqNullSafe(col("new_trip_count")) & (
        revenue_change == 0
    )
    change_type = (
        when(isnull("old_trip_count"), "added")
        .when(is_unchanged, "unchanged")
        .otherwise("restated")
    )
    return (
        select_measures(old, "old")
        .join(select_measures(new, "new"), join_keys, "full")
        .select(
            *join_keys, "old_trip_count", "new_trip_count", "old_revenue", "new_revenue"
        )
        .withColumns({"revenue_change": revenue_change, "change": change_type})
    )
