"""Trip demand by location, time and weather, and origin-destination flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.models import demand, flows, for_hire, weather
from meterhouse.models.conform import NATURAL_KEY_COLUMNS
from meterhouse.queries.inputs import Inputs
from meterhouse.settings import DEFAULTS, Settings
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Warehouse


def agg_trip_zone_daily(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate daily demand by pickup zone, with lagged values, rolling metrics and daily revenue rank."""
    inputs = Inputs(spark, source_dir)
    window = settings.window
    return demand.zone_daily(
        inputs.attributed_trips(window, NATURAL_KEY_COLUMNS),
        inputs["zone_master"],
        window,
    )


def agg_trip_zone_daily_dense(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate daily zone demand over a date spine so that rolling metrics span calendar days."""
    return demand.zone_daily_dense(
        Inputs(spark, source_dir).metered_trips(settings.window), settings.window
    )


def agg_trip_zone_daypart_dow(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the demand cube: trips, earnings, median totals and tip rates by zone, day of week and daypart."""
    inputs = Inputs(spark, source_dir)
    trips = materialize(
        inputs.trips(settings.window).select(*demand.CUBE_INPUTS), "trips"
    )
    return demand.demand_cube(trips, inputs["zone_master"], settings)


def agg_trip_band_profile(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate trips by distance, duration and fare band for each fleet, borough and daypart."""
    inputs = Inputs(spark, source_dir)
    return demand.band_profile(
        inputs.trips(settings.window), inputs["zone_master"], settings
    )


def agg_borough_dow_daypart(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate demand by borough, day of week and daypart for roster planning."""
    inputs = Inputs(spark, source_dir)
    return demand.borough_week_pattern(
        inputs.metered_trips(settings.window), inputs["zone_master"], settings
    )


def approx_fare_quantiles(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the approximate median and tail quantiles of trip totals by pickup zone, fleet and daypart."""
    return demand.fare_quantiles(
        Inputs(spark, source_dir).metered_trips(settings.window), settings
    )


def agg_weather_demand_daily(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join daily borough demand to weather, keeping days without trips."""
    inputs = Inputs(spark, source_dir)
    trips = inputs.metered_trips(settings.calendar)
    return weather.weather_demand(
        inputs["weather_daily"], trips, inputs["zone_master"], settings
    )


def agg_od_flow_matrix(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the origin-destination matrix of higher-volume zone pairs, with revenue and corridor speed."""
    inputs = Inputs(spark, source_dir)
    return flows.zone_flows(
        inputs.metered_trips(settings.window), inputs["zone_master"], settings.window
    )


def agg_borough_od_monthly(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate monthly origin-destination flows between boroughs for board reporting."""
    inputs = Inputs(spark, source_dir)
    return flows.borough_flows(
        inputs.metered_trips(settings.window), inputs["zone_master"], settings.window
    )


def zone_flow_rank(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank zones by their long-run share of cabs in a random walk over zone-to-zone trip flows."""
    return flows.flow_rank(
        Inputs(spark, source_dir).metered_trips(settings.window), settings
    )


def for_hire_feed_onboarding(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage for-hire platform trips and compare their daily zone volume with that of the taxi fleets."""
    inputs = Inputs(spark, source_dir)
    window = settings.window
    staged_trips = for_hire.stage_trips(inputs["for_hire_tripdata"])
    stored_trips = Warehouse(spark, warehouse_dir).write(
        "staging.for_hire_trips", staged_trips, "pickup_datetime"
    )
    return for_hire.daily_zone_volume(
        inputs.trip_outlines(window), stored_trips, inputs["zone_master"], window
    )
