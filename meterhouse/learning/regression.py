"""Linear models that are fitted in one distributed pass and scored as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, lit

from meterhouse.functions import ColumnOrName
from meterhouse.functions.numbers import or_zero

# Round fitted parameters to this many decimal places so that reruns don't depend on summation order.
_DECIMALS = 7
# Just enough regularisation to give a unique solution when features are collinear.
_RIDGE_PENALTY = 1e-4


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip a value to the range [``low``, ``high``]. Null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high)).cast("double")


def fit_linear(
    train_df: DataFrame,
    label: Column,
    features: Sequence[Column],
    weight: Column | None = None,
) -> Column:
    """Fit a ridge regression and return its prediction; 0 if there is nothing to learn from.

    Features may be numbers or flags, and null counts as 0.
    """
    features = [or_zero(feature.cast("double")) for feature in features]
    feature_names = [f"feature{i}" for i in range(len(features))]
    labeled_df = train_df.select(
        label.cast("double").alias("label"),
        (lit(1.0) if weight is None else weight).alias("weight"),
        *(feature.alias(name) for feature, name in zip(features, feature_names)),
    )
    if labeled_df.isEmpty():
        return lit(0.0)
    assembled_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(labeled_df)
    model = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    ).fit(assembled_df)
    terms = (
        feature * round(float(coef), _DECIMALS)
        for feature, coef in zip(features, model.coefficients)
    )
    return sum(terms, lit(round(model.intercept, _DECIMALS)))


def fit_huber(
    train_df: DataFrame,
    label: Column,
    features: Sequence[Column],
    residual_scale: Column,
    num_iterations: int = 2,
) -> Column:
    """Fit like ``fit_linear``, using Huber loss with a threshold of 1 on residuals divided by ``residual_scale``.

    Uses iteratively reweighted least squares, starting from a prediction of 0.
    """
    prediction = lit(0.0)
    for _ in range(num_iterations):
        weight = 1 / (
            residual_scale * greatest(residual_scale, F.abs(label - prediction))
        )
        prediction = fit_linear(train_df, label, features, weight)
    return prediction


def fit_level_effects(
    train_df: DataFrame,
    residual: Column,
    factor_col: str,
    output_col: str,
    prior_count: int = 20,
) -> DataFrame:
    """Compute the mean residual per level of ``factor_col``, shrunk towards 0 for levels with few rows."""
    effect = F.sum(residual) / (count("*") + prior_count)
    return train_df.groupBy(factor_col).agg(
        F.round(effect, _DECIMALS).alias(output_col)
    )
