"""Time series weather reports: summaries, resampling, extremes and anomalies. Days and hours are UTC."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    pmod,
    row_number,
    stddev_samp,
    when,
)

from obslake.functions.geo import has_valid_coordinates
from obslake.functions.readings import is_plausible, null_if_implausible
from obslake.functions.times import hour_start, count_distinct_hours_of_day, utc_date
from obslake.operators.bursts import sample_range_bounds
from obslake.operators.observations import (
    HOURLY_SERIES_KEYS,
    aggregate_daily_temperatures,
    aggregate_hourly_temperatures,
    filter_with_time_and_location,
    distinct_temperature_readings,
)
from obslake.operators.series import rolling_statistics
from obslake.schema import LOCATION

# Each ranking's metric, and the sign that puts the most extreme value first in ascending order.
_EXTREMES = {
    "warmest": ("temperature_c", -1),
    "coldest": ("temperature_c", 1),
    "windiest": ("wind_speed_kmh", -1),
}


def daily_summary(observations: DataFrame) -> DataFrame:
    """Aggregate deduplicated observations per location and day, ignoring implausible values."""
    return (
        filter_with_time_and_location(observations)
        .distinct()
        .groupBy(*LOCATION, utc_date("ingested_at").alias("obs_date"))
        .agg(
            count("*").alias("observations"),
            count_distinct_hours_of_day("ingested_at").alias("hours_covered"),
            F.min(null_if_implausible("temperature_c")).alias("min_temperature_c"),
            F.max(null_if_implausible("temperature_c")).alias("max_temperature_c"),
            avg(null_if_implausible("temperature_c")).alias("mean_temperature_c"),
            F.max(null_if_implausible("wind_speed_kmh")).alias("max_wind_kmh"),
            avg(null_if_implausible("humidity_pct")).alias("mean_humidity_pct"),
        )
    )


def filled_hourly_series(observations: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return hourly mean temperatures, filling gaps of up to ``max_gap_hours`` by linear interpolation."""
    series_window = Window.partitionBy(*HOURLY_SERIES_KEYS).orderBy("hour")
    return (
        aggregate_hourly_temperatures(observations)
        .withColumns(
            {
                "stride": lead("hour").over(series_window) - col("hour"),
                "rise": lead("temperature_c").over(series_window)
                - col("temperature_c"),
            }
        )
        .withColumn(
            "step",
            expr(
                f"explode(sequence(0, if(stride - 1 <= {max_gap_hours}, stride - 1, 0)))"
            ),
        )
        .select(
            *LOCATION,
            hour_start(expr("hour + step")).alias("hour_start"),
            expr("if(step = 0, readings, 0) AS readings"),
            expr(
                "if(step = 0, temperature_c, temperature_c + rise * step / stride) AS temperature_c"
            ),
            expr("step > 0 AS is_filled"),
        )
    )


def rolling_temperatures(observations: DataFrame, hours: int = 24) -> DataFrame:
    """Compute each location's min, max and mean temperature over the trailing ``hours`` at each observation time."""
    readings = distinct_temperature_readings(observations)
    range_bounds = sample_range_bounds(observations, LOCATION, "ingested_at")
    rolling_df = rolling_statistics(
        readings, LOCATION, "ingested_at", "temperature_c", hours, range_bounds
    )
    return rolling_df.toDF(
        *LOCATION, "ingested_at", "readings", "min_c", "max_c", "mean_c"
    )


def area_rollup(observations: DataFrame, cell_degrees: int = 10) -> DataFrame:
    """Roll up temperatures by area and by day, month, year and ``all``, weighting each location-day equally."""
    periods_expr = "array(string(obs_date), left(string(obs_date), 7), left(string(obs_date), 4), 'all')"
    area_cols = [
        expr(
            f"int(floor(floor({coordinate}) / {cell_degrees}) * {cell_degrees}) AS {name}"
        )
        for coordinate, name in zip(LOCATION, ("area_lat", "area_lon"))
    ]
    min_max_aggs = [F.min("min_c").alias("min_c"), F.max("max_c").alias("max_c")]
    return (
        aggregate_daily_temperatures(observations.filter(has_valid_coordinates()))
        .withColumn("period", explode(expr(periods_expr)))
        .groupBy(*LOCATION, "period")
        .agg(
            count("*").alias("days"),
            F.sum("mean_c").alias("sum_of_means"),
            *min_max_aggs,
        )
        .groupBy(*area_cols, "period")
        .agg(
            count("*").alias("locations"),
            F.sum("days").alias("location_days"),
            expr("sum(sum_of_means) / sum(days) AS mean_c"),
            *min_max_aggs,
        )
    )


def daily_extremes(observations: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's ``top_n`` warmest, coldest and windiest locations, and when each first reached its extreme."""
    peak_aggs = [
        F.min(
            when(
                is_plausible(metric),
                expr(
                    f"struct({sign} * {metric} AS mildness, ingested_at AS reached_at)"
                ),
            )
        )
        .withField("sign", lit(sign))
        .alias(category)
        for category, (metric, sign) in _EXTREMES.items()
    ]
    rank_window = Window.partitionBy("obs_date", "category").orderBy(
        "mildness", *LOCATION
    )
    return (
        filter_with_time_and_location(observations)
        .groupBy(*LOCATION, utc_date("ingested_at").alias("obs_date"))
        .agg(*peak_aggs)
        .unpivot([*LOCATION, "obs_date"], list(_EXTREMES), "category", "peak")
        .filter("peak IS NOT NULL")
        .select("obs_date", "category", *LOCATION, "peak.*")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .selectExpr(
            "obs_date",
            "category",
            "place",
            *LOCATION,
            "sign * mildness AS reading",
            "reached_at",
        )
    )


def hourly_anomalies(
    observations: DataFrame,
    z_threshold: float = 3,
    min_days: int = 10,
    min_stddev_c: float = 0.01,
) -> DataFrame:
    """Find hourly means more than ``z_threshold`` standard deviations from the location's mean for that hour of day."""
    baseline_window = Window.partitionBy(*HOURLY_SERIES_KEYS, "hour_of_day")
    has_baseline = (col("days") >= min_days) & (col("deviation") >= min_stddev_c)
    return (
        aggregate_hourly_temperatures(observations)
        .withColumn("hour_of_day", pmod("hour", 24))
        .withColumns(
            {
                "days": count("*").over(baseline_window),
                "normal_c": avg("temperature_c").over(baseline_window),
                "deviation": stddev_samp("temperature_c").over(baseline_window),
            }
        )
        .withColumn(
            "z_score",
            when(has_baseline, expr("try_divide(temperature_c - normal_c, deviation)")),
        )
        .filter(F.abs("z_score") > z_threshold)
        .select(
            *LOCATION,
            hour_start(col("hour")).alias("hour_start"),
            "temperature_c",
            "normal_c",
            "z_score",
        )
    )
