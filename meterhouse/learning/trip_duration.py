"""Predict trip durations to impute implausible meter times."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, exp, log, sin, when

from meterhouse.functions import trips as trip
from meterhouse.functions.clock import timestamp_ntz_literal
from meterhouse.functions.numbers import or_zero
from meterhouse.learning.regression import clip, fit_linear, fit_level_effects
from meterhouse.models.conform import ZONE_COLUMNS
from meterhouse.models.dimensions import is_non_working_day
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.settings import Settings
from meterhouse.sources.scratch import materialize

# Distances at or above this limit are treated as odometer faults.
MAX_MILES = 9999


def _build_features(settings: Settings) -> list[Column]:
    """Build the features. Log-distance terms model higher speeds on long trips; Fourier terms model daily traffic."""
    log_miles = log("trip_distance")
    hour_angle = trip.pickup_hour() * (2 * math.pi / 24)
    fourier_terms = [
        trig_fn(hour_angle * harmonic)
        for harmonic in (1, 2, 3)
        for trig_fn in (sin, cos)
    ]
    is_green = col("service_type") == "green"
    return [
        log_miles,
        log_miles * log_miles,
        *fourier_terms,
        is_non_working_day("pickup_date", settings.holidays),
        is_green,
    ]


def predict_durations(
    trips_df: DataFrame, holdout_start: date, settings: Settings
) -> DataFrame:
    """Predict durations in seconds for all implausible trips, and for plausible trips from ``holdout_start`` onwards.

    Log duration is regressed on distance, time and fleet, training on earlier plausible trips.
    Pickup zone effects and then dropoff zone effects are fitted to the residuals.
    """
    min_seconds = settings.min_plausible_seconds
    max_seconds = trip.MAX_TRIP_DURATION.total_seconds()
    seconds = trip.trip_seconds()
    miles = col("trip_distance")
    is_plausible = (
        (seconds >= min_seconds)
        & (seconds < max_seconds)
        & ~trip.is_faster_than(settings.max_plausible_mph)
    )
    is_before_holdout = col("pickup_datetime") < timestamp_ntz_literal(holdout_start)
    role = (
        when(~is_plausible, "repair")
        .when(is_before_holdout, "training")
        .otherwise("holdout")
        .alias("role")
    )
    examples_df = materialize(
        trips_df.where(
            settings.window.holds_time("pickup_datetime")
            & (miles > 0)
            & (miles < MAX_MILES)
        ).select(
            when(role != "training", col("trip_key")).alias("trip_key"),
            role,
            seconds,
            trip.pickup_date(),
            "pickup_datetime",
            "service_type",
            "trip_distance",
            *ZONE_COLUMNS,
        ),
        "durations",
    )

    is_training = col("role") == "training"
    label = log(clip("trip_seconds", 1, max_seconds))
    prediction = fit_linear(
        examples_df.where(is_training), label, _build_features(settings)
    )
    for zone_col in ZONE_COLUMNS:
        effect_col = f"{zone_col}_effect"
        effects_df = materialize(
            fit_level_effects(
                examples_df.where(is_training), label - prediction, zone_col, effect_col
            ),
            "effects",
        )
        examples_df = examples_df.join(broadcast_if_small(effects_df), zone_col, "left")
        prediction += or_zero(effect_col)
    predicted_seconds = clip(exp(prediction), max(min_seconds, 1), max_seconds).alias(
        "predicted_seconds"
    )
    return examples_df.where(~is_training).select(
        "trip_key", "role", "trip_seconds", predicted_seconds
    )
