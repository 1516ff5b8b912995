"""Estimate cash tips, which meters don't record, from trips with recorded tips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from meterhouse.functions import trips as trip
from meterhouse.functions.clock import DateRange, timestamp_ntz_literal
from meterhouse.functions.numbers import add_up
from meterhouse.learning.regression import fit_huber
from meterhouse.models.finance import filter_billable_trips
from meterhouse.sources.lookups import CASH_PAYMENT_TYPE, TIP_CAPTURING_TYPES
from meterhouse.sources.scratch import materialize

# The assumed residual scale is share * (dollars + bill). Tips with larger residuals are downweighted.
_USUAL_ERROR_SHARE = 0.3
_USUAL_ERROR_DOLLARS = 10.0


def predict_tips(
    trips_df: DataFrame, holdout_start: date, window: DateRange
) -> DataFrame:
    """Predict tips for all cash trips, and for trips with recorded tips from ``holdout_start`` onwards.

    Riders tip on the bill they see, so the tip is regressed on the bill components, training on earlier trips
    with recorded tips. Predictions are expected values, so they sum to a fair estimate of a driver's cash tips.
    Residuals are scaled by bill size and outliers are downweighted, making the fit robust to faulty meters.
    """
    is_cash = col("payment_type") == CASH_PAYMENT_TYPE
    has_recorded_tip = (
        col("payment_type").isin(TIP_CAPTURING_TYPES) & col("tip_amount").isNotNull()
    )
    is_before_holdout = col("pickup_datetime") < timestamp_ntz_literal(holdout_start)
    role = (
        when(is_cash, "cash")
        .when(is_before_holdout, "training")
        .otherwise("holdout")
        .alias("role")
    )
    bill_cols = ("fare_amount", "total_surcharges", "tolls_amount", "airport_fee")
    examples_df = materialize(
        filter_billable_trips(trips_df, window)
        .where((col("fare_amount") > 0) & (is_cash | has_recorded_tip))
        .withColumn("total_surcharges", trip.total_surcharges())
        .select(
            when(role != "training", col("trip_key")).alias("trip_key"),
            role,
            when(has_recorded_tip, col("tip_amount")).alias("recorded_tip"),
            "service_type",
            *bill_cols,
        ),
        "tips",
    )

    is_training = col("role") == "training"
    features = [*map(col, bill_cols), col("service_type") == "green"]
    residual_scale = _USUAL_ERROR_SHARE * (
        _USUAL_ERROR_DOLLARS + add_up(*map(F.abs, bill_cols))
    )
    prediction = fit_huber(
        examples_df.where(is_training), col("recorded_tip"), features, residual_scale
    )
    predicted_tip = greatest(prediction, lit(0.0)).alias("predicted_tip")
    return examples_df.where(~is_training).select(
        "trip_key", "role", "recorded_tip", predicted_tip
    )
