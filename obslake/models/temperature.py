"""Temperature models: daily cycle fitting, next-hour forecasting and next-day frost prediction."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    expr,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sin,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from obslake.functions.times import (
    day_fraction,
    hour_start,
    count_distinct_hours_of_day,
    utc_date,
)
from obslake.models.linear import fit_linear, fit_logistic, solar_harmonics
from obslake.operators.observations import (
    HOURLY_SERIES_KEYS,
    aggregate_hourly_temperatures,
    distinct_temperature_readings,
)
from obslake.schema import LOCATION
from obslake.sources.scratch import materialize

# Temperature rarely changes more than this in an hour. A larger change is usually a faulty reading that soon reverts.
_MAX_NORMAL_STEP_C = 4.0
_HOURLY_FEATURES = (
    "last_step",
    "last_jolt",
    "jolt_before",
    "recent_step",
    "usual_step",
    "solar_sin",
    "solar_cos",
)


def fit_daily_cycle(observations: DataFrame, min_hours_of_day: int = 12) -> DataFrame:
    """Fit ``level_c + cos_c * cos(a) + sin_c * sin(a)`` to each location's temperature by least squares.

    ``a`` is the UTC time of day as an angle. The fit needs only means and covariances, which Spark computes with
    partial aggregation, so no single task has to hold all of a location's readings.
    """
    angle = day_fraction("ingested_at") * (2 * math.pi)
    points = distinct_temperature_readings(observations).select(
        *LOCATION,
        "ingested_at",
        cos(angle).alias("c"),
        sin(angle).alias("s"),
        col("temperature_c").alias("t"),
    )
    moments = points.groupBy(*LOCATION).agg(
        count("*").alias("readings"),
        count_distinct_hours_of_day("ingested_at").alias("hours_of_day"),
        *(avg(name).alias(f"mean_{name}") for name in "cst"),
        *(
            covar_pop(*pair).alias(pair)
            for pair in ("cc", "cs", "ss", "ct", "st", "tt")
        ),
    )
    return (
        moments.filter(col("hours_of_day") >= min_hours_of_day)
        .selectExpr(
            "*",
            "(ct * ss - st * cs) / (cc * ss - cs * cs) AS cos_c",
            "(st * cc - ct * cs) / (cc * ss - cs * cs) AS sin_c",
        )
        .selectExpr(
            *LOCATION,
            "readings",
            "mean_t - cos_c * mean_c - sin_c * mean_s AS level_c",
            "cos_c",
            "sin_c",
            "sqrt(greatest(tt - cos_c * ct - sin_c * st, 0)) AS rmse_c",
        )
    )


def forecast_next_hour(observations: DataFrame, train_before: date) -> DataFrame:
    """Train on the days before ``train_before``, then predict each later hourly mean from the preceding hours.

    The model predicts the next change from the previous change, the rolling mean of recent changes, the change at
    the same hour on earlier days, and the solar time. With no training data, it predicts no change.
    """
    features_df = materialize(_build_hourly_features(observations), "hourly-cases")
    is_training = utc_date("hour_start") < lit(train_before)
    train_df = features_df.filter(is_training & expr("change = step OR last_jolt != 0"))
    predicted_change = fit_linear(
        train_df, _HOURLY_FEATURES, "change", default=lit(0.0)
    )
    return features_df.filter(~is_training).select(
        *LOCATION,
        "hour_start",
        "previous_c",
        col("temperature_c").alias("actual_c"),
        (col("previous_c") + predicted_change).alias("predicted_c"),
    )


def predict_frost(observations: DataFrame, train_before: date) -> DataFrame:
    """Train on the days before ``train_before``, then predict each later day's probability of a reading below freezing.

    Features come from the location's previous day: its minimum, mean, standard deviation, and the trend from its
    first to its last hours.
    """
    time_of_day = day_fraction("ingested_at")
    features = {
        "low": F.min("temperature_c"),
        "mean": avg("temperature_c"),
        "swing": stddev_pop("temperature_c"),
        "opening": avg(when(time_of_day < 1 / 12, col("temperature_c"))),
        "closing": avg(when(time_of_day >= 11 / 12, col("temperature_c"))),
    }
    daily_stats = (
        distinct_temperature_readings(observations)
        .groupBy(*LOCATION, utc_date("ingested_at").alias("obs_date"))
        .agg(*(feature.alias(name) for name, feature in features.items()))
        .withColumn(
            "trend",
            _clip(zeroifnull(expr("closing - opening")), 2 * _MAX_NORMAL_STEP_C),
        )
    )
    feature_columns = ["low", "mean", "swing", "trend"]
    daily_window = Window.partitionBy(*LOCATION).orderBy("obs_date")
    features_df = materialize(
        daily_stats.withColumn(
            "before", lag(struct("obs_date", *feature_columns)).over(daily_window)
        )
        .filter("datediff(obs_date, before.obs_date) = 1")
        .selectExpr(
            *LOCATION,
            "obs_date",
            "low < 0 AS had_frost",
            *(f"before.{name}" for name in feature_columns),
        ),
        "frost-cases",
    )
    is_training = col("obs_date") < lit(train_before)
    probability = fit_logistic(
        features_df.filter(is_training), feature_columns, "had_frost"
    )
    return features_df.filter(~is_training).select(
        *LOCATION, "obs_date", "had_frost", probability.alias("frost_probability")
    )


def _build_hourly_features(observations: DataFrame) -> DataFrame:
    """Build the ``change`` label and lagged features for each hour whose previous hour has data.

    Features use earlier hours only. Each change is split into ``step``, which is clipped to the normal range, and
    the remaining spike, which feeds ``last_jolt`` and ``jolt_before``.
    """
    hourly_window = Window.partitionBy(*HOURLY_SERIES_KEYS).orderBy("hour")
    same_hour_window = (
        Window.partitionBy(*HOURLY_SERIES_KEYS, "hour_of_day")
        .orderBy("hour")
        .rowsBetween(-30, -1)
    )

    def lag_hours(hours: int, expression: str) -> Column:
        is_expected_hour = lag("hour", hours).over(hourly_window) == col("hour") - hours
        return when(is_expected_hour, lag(expr(expression), hours).over(hourly_window))

    features = {
        "last_step": lag_hours(1, "step"),
        "last_jolt": lag_hours(1, "change - step"),
        "jolt_before": lag_hours(2, "change - step"),
        "recent_step": avg("step").over(hourly_window.rangeBetween(-6, -1)),
        "usual_step": F.sum("step").over(same_hour_window)
        / (count("*").over(same_hour_window) + 1),
    }
    return (
        aggregate_hourly_temperatures(observations)
        .withColumn("previous_c", lag_hours(1, "temperature_c"))
        .filter("previous_c IS NOT NULL")
        .withColumns(
            {
                "change": expr("temperature_c - previous_c"),
                "hour_start": hour_start(col("hour")),
            }
        )
        .withColumns(
            {
                "step": _clip(col("change"), _MAX_NORMAL_STEP_C),
                "hour_of_day": pmod("hour", 24),
            }
        )
        .withColumns({name: zeroifnull(feature) for name, feature in features.items()})
        .withColumns(solar_harmonics("hour_start"))
        # Ignore a spike that reverses the previous one, since the series is already back to normal.
        .withColumn("last_jolt", expr("if(last_jolt * jolt_before < 0, 0, last_jolt)"))
    )


def _clip(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))
