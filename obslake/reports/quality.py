"""Data quality checks for the warehouse, which accepts any feed values: gaps, duplicates, staleness and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, when

from obslake.functions.geo import has_valid_coordinates
from obslake.functions.readings import STALE_AFTER_SECONDS, all_not_null, is_plausible
from obslake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    epoch_hour,
    micros_between,
    seconds_between,
    utc_date,
)
from obslake.operators.bursts import sample_range_bounds
from obslake.operators.latest import get_latest_per_key
from obslake.operators.observations import filter_with_time_and_location
from obslake.operators.series import collapse_runs, with_adjacent_rows
from obslake.schema import LOCATION, METRICS, OBSERVATION_COLUMNS

_SHORT_NAMES = dict(zip(METRICS, ("temperature", "wind", "humidity")))


def daily_quality(observations: DataFrame) -> DataFrame:
    """Count rows, duplicates, conflicting (time, location) keys, and null and out-of-range values per UTC day."""
    checks = {
        "bad_coordinates": ~has_valid_coordinates(),
        **{
            f"null_{name}": col(metric).isNull()
            for metric, name in _SHORT_NAMES.items()
        },
        **{
            f"bad_{name}": ~is_plausible(metric)
            for metric, name in _SHORT_NAMES.items()
        },
    }
    key_cols = ["ingested_at", *LOCATION]
    return (
        observations.groupBy(*OBSERVATION_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy(*key_cols)
        .agg(
            F.sum("copies").alias("rows"),
            count("*").alias("variants"),
            *(
                F.sum(when(is_invalid, col("copies")).otherwise(0)).alias(name)
                for name, is_invalid in checks.items()
            ),
        )
        .groupBy(utc_date("ingested_at").alias("obs_date"))
        .agg(
            F.sum("rows").alias("total_rows"),
            expr("sum(rows - variants) AS repeated_rows"),
            count_if(all_not_null(key_cols) & (col("variants") > 1)).alias(
                "conflicting_keys"
            ),
            *(F.sum(name).alias(name) for name in checks),
        )
    )


def location_staleness(
    observations: DataFrame, stale_after_seconds: int = STALE_AFTER_SECONDS
) -> DataFrame:
    """Return the times of each location's latest and latest complete observations.

    Age is relative to the latest row in the data, not the wall clock.
    """
    valid_df = filter_with_time_and_location(observations)
    return (
        valid_df.groupBy(*LOCATION)
        .agg(
            F.max("ingested_at").alias("last_seen_at"),
            F.max(when(all_not_null(METRICS), col("ingested_at"))).alias(
                "last_complete_at"
            ),
        )
        .withColumn(
            "age_seconds",
            seconds_between(
                "last_seen_at", valid_df.agg(F.max("ingested_at")).scalar()
            ),
        )
        .withColumn("is_stale", col("age_seconds") > stale_after_seconds)
    )


def find_gaps(observations: DataFrame) -> DataFrame:
    """Find runs of missing clock hours in each location's time series, with the observation times on either side."""
    location_window = Window.partitionBy(*LOCATION).orderBy("hour")
    return (
        filter_with_time_and_location(observations)
        .groupBy(*LOCATION, epoch_hour("ingested_at").alias("hour"))
        .agg(
            F.min("ingested_at").alias("first_after"),
            F.max("ingested_at").alias("last"),
        )
        .select(
            *LOCATION,
            lag("last").over(location_window).alias("last_before"),
            "first_after",
            (col("hour") - lag("hour").over(location_window) - 1).alias(
                "missing_hours"
            ),
        )
        .filter("missing_hours > 0")
    )


def find_stuck_runs(
    observations: DataFrame, min_readings: int = 3, min_hours: float = 6
) -> DataFrame:
    """Find long runs of complete readings in which all three of a location's metrics stay constant."""
    readings = get_latest_per_key(
        observations.filter(all_not_null(METRICS)), ["ingested_at", *LOCATION]
    )
    range_bounds = sample_range_bounds(observations, LOCATION, "ingested_at")
    return (
        collapse_runs(readings, LOCATION, "ingested_at", METRICS, cuts=range_bounds)
        .filter(col("length") >= min_readings)
        .filter(
            micros_between("started_at", "ended_at")
            >= min_hours * HOUR * MICROS_PER_SECOND
        )
        .selectExpr(*LOCATION, "started_at", "ended_at", "length AS readings", *METRICS)
    )


def find_spikes(
    observations: DataFrame, threshold_c: float = 9.95, max_gap_hours: float = 3
) -> DataFrame:
    """Find temperatures more than ``threshold_c`` above, or below, both the previous and the next reading."""
    readings = (
        filter_with_time_and_location(observations)
        .filter(is_plausible("temperature_c"))
        .groupBy(*LOCATION, "ingested_at")
        .agg(F.max("temperature_c").alias("temperature_c"))
    )
    max_gap_micros = max_gap_hours * HOUR * MICROS_PER_SECOND
    range_bounds = sample_range_bounds(observations, LOCATION, "ingested_at")
    return (
        with_adjacent_rows(
            readings, LOCATION, "ingested_at", ["temperature_c"], cuts=range_bounds
        )
        .filter(micros_between("previous.ingested_at", "ingested_at") <= max_gap_micros)
        .filter(micros_between("ingested_at", "next.ingested_at") <= max_gap_micros)
        .selectExpr(
            *readings.columns,
            "previous.temperature_c AS previous_c",
            "next.temperature_c AS next_c",
        )
        .filter(
            (expr("temperature_c - greatest(previous_c, next_c)") > threshold_c)
            | (expr("least(previous_c, next_c) - temperature_c") > threshold_c)
        )
    )
