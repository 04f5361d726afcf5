"""Validation rules for readings. The feed reports errors with sentinel values such as -999 and 9999."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# Inclusive physical limits of each metric, in its column's unit.
PLAUSIBLE_RANGES = {
    "temperature_c": (-90, 60),
    "wind_speed_kmh": (0, 400),
    "humidity_pct": (0, 100),
}

STRONG_WIND_KMH = 50

# An observation is stale after two hourly polls without an update.
STALE_AFTER_SECONDS = 7_200


def is_plausible(metric: str) -> Column:
    """Check whether the metric is within its plausible range. False for NaN and null for null."""
    return col(metric).between(*PLAUSIBLE_RANGES[metric])


def null_if_implausible(metric: str) -> Column:
    """Return the metric with out-of-range values replaced by null."""
    return when(is_plausible(metric), col(metric))


def is_strong_wind(threshold_kmh: float = STRONG_WIND_KMH) -> Column:
    """Check whether the wind speed is plausible and at least ``threshold_kmh``."""
    return is_plausible("wind_speed_kmh") & (col("wind_speed_kmh") >= threshold_kmh)


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all columns are non-null. Unlike ``dropna``, this does not treat NaN as missing."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
