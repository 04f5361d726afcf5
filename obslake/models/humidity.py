"""Imputation of humidity values missing from sparse responses."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, zeroifnull

from obslake.functions.readings import PLAUSIBLE_RANGES, is_plausible
from obslake.functions.times import utc_date
from obslake.models.linear import fit_linear, solar_harmonics
from obslake.operators.observations import distinct_temperature_readings
from obslake.operators.skew import join_with_hot_key_broadcast
from obslake.schema import LOCATION, OBSERVATION_COLUMNS
from obslake.sources.scratch import materialize

# Shrinkage strength: a location's offset gets half weight at this many training examples.
_PRIOR_EXAMPLES = 24


def impute_humidity(observations: DataFrame, train_before: date) -> DataFrame:
    """Estimate humidity for each distinct row with plausible temperature and wind, and impute the unknown values.

    The estimate is a regression on temperature, wind and solar time, plus a per-location offset. Both are fitted
    only on known humidity values from the days before ``train_before``, so known values from later days serve as
    a holdout set.
    """
    low, high = PLAUSIBLE_RANGES["humidity_pct"]
    harmonics = solar_harmonics("ingested_at")
    readings = materialize(
        distinct_temperature_readings(
            observations.filter(is_plausible("wind_speed_kmh"))
        ),
        "humidity-rows",
    )
    readings = readings.withColumns(
        {"is_imputed": ~is_plausible("humidity_pct").eqNullSafe(True), **harmonics}
    )
    train_df = readings.filter(
        ~col("is_imputed") & (utc_date("ingested_at") < lit(train_before))
    )

    features = ["temperature_c", "wind_speed_kmh", *harmonics]
    global_estimate = fit_linear(
        train_df, features, "humidity_pct", default=lit((low + high) / 2)
    )
    offsets = train_df.groupBy(*LOCATION).agg(
        count("*").alias("examples"),
        (
            F.sum(col("humidity_pct") - global_estimate)
            / (count("*") + _PRIOR_EXAMPLES)
        ).alias("offset"),
    )
    estimate = greatest(
        least(global_estimate + zeroifnull("offset"), lit(high)), lit(low)
    )
    return (
        join_with_hot_key_broadcast(readings, offsets, LOCATION, weight="examples")
        .select(*OBSERVATION_COLUMNS, "is_imputed", estimate.alias("estimate_pct"))
        .withColumn("filled_pct", expr("if(is_imputed, estimate_pct, humidity_pct)"))
    )
