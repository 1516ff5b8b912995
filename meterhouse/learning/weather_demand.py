"""Predict daily demand per borough from calendar and weather features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, when

from meterhouse.functions.clock import day_of_week, date_literal
from meterhouse.functions.numbers import or_zero
from meterhouse.learning.regression import fit_linear
from meterhouse.models import weather as conditions
from meterhouse.models.demand import reported
from meterhouse.models.dimensions import is_holiday
from meterhouse.models.zones import with_zone_as_of
from meterhouse.settings import Settings
from meterhouse.sources.scratch import materialize

# Effects are shrunk by half at this many training trips, and approach full size with far more.
_SHRINKAGE_PRIOR_TRIPS = 3000


def _build_features(settings: Settings) -> list[Column]:
    temperature = col("temp_avg_f")
    return [
        *(day_of_week("obs_date") == day for day in range(1, 7)),
        is_holiday("obs_date", settings.holidays),
        conditions.is_snow_day(),
        conditions.weather_class() == "wet",
        temperature > conditions.HOT_FAHRENHEIT,
        temperature < conditions.FREEZING_FAHRENHEIT,
    ]


def predict_demand(
    weather_df: DataFrame,
    trips_df: DataFrame,
    zone_master_df: DataFrame,
    holdout_start: date,
    settings: Settings,
) -> DataFrame:
    """Predict trip counts for each borough and day with weather data, from ``holdout_start`` to the window's end.

    Boroughs differ in size but respond similarly, so one pooled regression models daily demand relative
    to each borough's training mean. Busy boroughs get more weight because their ratios are less noisy.
    With little training data, predictions are shrunk towards that mean.
    """
    join_keys = ["obs_date", "borough_name"]
    window = settings.window
    demand_df = (
        with_zone_as_of(reported(trips_df, window), zone_master_df, "borough_name")
        .groupBy(col("pickup_date").alias("obs_date"), "borough_name")
        .agg(count("*").alias("actual_trips"))
    )
    is_training = col("obs_date") < date_literal(holdout_start)
    actual_trips = col("actual_trips")
    baseline = col("usual")
    daily_df = materialize(
        weather_df.where(window.holds_date("obs_date"))
        .join(demand_df, join_keys, "left")
        .fillna({"actual_trips": 0})
        .withColumn(
            "usual",
            or_zero(
                avg(when(is_training, actual_trips)).over(
                    Window.partitionBy("borough_name")
                )
            ),
        ),
        "demand",
    )
    train_df = daily_df.where(is_training & (baseline > 0))
    effect = fit_linear(
        train_df,
        actual_trips / baseline - 1,
        _build_features(settings),
        weight=baseline,
    )
    train_trip_count = train_df.agg(or_zero(F.sum(actual_trips))).first()[0]
    demand_ratio = 1 + effect * train_trip_count / (
        train_trip_count + _SHRINKAGE_PRIOR_TRIPS
    )
    predicted_trips = (baseline * greatest(demand_ratio, lit(0.0))).alias(
        "predicted_trips"
    )
    return daily_df.where(~is_training).select(
        *join_keys, actual_trips, predicted_trips
    )
