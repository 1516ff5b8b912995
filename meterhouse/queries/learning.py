"""Prediction and clustering models trained on trips. The window's last month is the holdout set."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterhouse.learning.tips import predict_tips
from meterhouse.learning.trip_duration import predict_durations
from meterhouse.learning.weather_demand import predict_demand
from meterhouse.learning.zone_types import cluster_zones
from meterhouse.models.conform import TIME_COLUMNS, ZONE_COLUMNS, deduplicate_trips
from meterhouse.queries.inputs import Inputs
from meterhouse.settings import DEFAULTS, Settings


def _last_month_start(settings: Settings) -> date:
    return (settings.window.end - timedelta(days=1)).replace(day=1)


def learn_trip_duration(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict durations for trips with implausible meter timestamps and for holdout trips."""
    records = Inputs(spark, source_dir).records(settings.window)
    trips = deduplicate_trips(
        records, ["service_type", *TIME_COLUMNS, *ZONE_COLUMNS, "trip_distance"]
    )
    return predict_durations(trips, _last_month_start(settings), settings)


def learn_unrecorded_tips(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict tips for cash trips and for holdout trips with known tips."""
    return predict_tips(
        Inputs(spark, source_dir).trips(settings.window),
        _last_month_start(settings),
        settings.window,
    )


def learn_weather_demand(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict daily trip counts per borough in the holdout month from calendar and weather features."""
    inputs = Inputs(spark, source_dir)
    trips = inputs.trip_outlines(settings.window)
    return predict_demand(
        inputs["weather_daily"],
        trips,
        inputs["zone_master"],
        _last_month_start(settings),
        settings,
    )


def cluster_zone_demand_profiles(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group pickup zones into four clusters by time-of-day demand profile for roster planning."""
    return cluster_zones(
        Inputs(spark, source_dir).trip_outlines(settings.window), settings.window
    )
