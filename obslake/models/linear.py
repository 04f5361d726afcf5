"""Linear models fitted with MLlib and returned as plain column expressions.

Scoring with an expression avoids building a feature vector per row and benefits from whole-stage code generation.
"""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    count_if,
    exp,
    lit,
    nanvl,
    radians,
    sin,
)

from obslake.functions.times import day_fraction

# Just enough regularization to keep the fit well defined when features are collinear or classes are separable.
_L2_PENALTY = 1e-4


def solar_harmonics(time: Column | str) -> dict[str, Column]:
    """Return the sine and cosine of local solar time, which aligns the daily cycle across longitudes."""
    angle = day_fraction(time) * (2 * math.pi) + radians("longitude")
    return {
        "solar_sin": nanvl(sin(angle), lit(0.0)),
        "solar_cos": nanvl(cos(angle), lit(0.0)),
    }


def fit_linear(
    train_df: DataFrame, features: Sequence[str], label: str, default: Column
) -> Column:
    """Fit ``label`` with the normal equations and return the prediction, or ``default`` if ``train_df`` is empty."""
    if train_df.isEmpty():
        return default
    model = LinearRegression(solver="normal", regParam=_L2_PENALTY).fit(
        _to_training_data(train_df, features, label)
    )
    return _linear_predictor(model, features)


def fit_logistic(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a logistic regression and return the predicted probability of the boolean ``label``.

    Falls back to the Laplace-smoothed positive rate if either class has no training examples.
    """
    num_rows, num_positive = train_df.agg(count("*"), count_if(label)).first()
    if num_positive in (0, num_rows):
        return lit((num_positive + 1) / (num_rows + 2))
    model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-4).fit(
        _to_training_data(train_df, features, label)
    )
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def _to_training_data(
    train_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    vector = array_to_vector(array(*features))
    return train_df.select(
        vector.alias("features"), col(label).cast("double").alias("label")
    )


def _linear_predictor(model, features: Sequence[str]) -> Column:
    terms = (
        col(name) * float(weight)
        for name, weight in zip(features, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))
