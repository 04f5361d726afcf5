"""Warehouse reports: data quality, time series and spatial analysis, and sketch-based approximations."""

from pyspark.sql import DataFrame, SparkSession

from obslake.queries.workspace import Workspace
from obslake.reports import places, quality, sketches, weather
from obslake.sources.tables import read_table


def daily_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report duplicates, conflicts, nulls and out-of-range values in the warehouse per day."""
    return quality.daily_quality(_read_observations(spark, tables))


def location_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Report the age of each location's latest observation, and whether it has missed two polls."""
    return quality.location_staleness(_read_observations(spark, tables))


def observation_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps in each location's hourly time series."""
    return quality.find_gaps(_read_observations(spark, tables))


def stuck_value_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Find runs of six hours or more in which timestamps advanced but the reading did not change."""
    return quality.find_stuck_runs(_read_observations(spark, tables))


def temperature_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Find isolated temperature spikes of ten degrees relative to both the previous and the next reading."""
    return quality.find_spikes(_read_observations(spark, tables))


def daily_location_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate weather metrics by location and day."""
    return weather.daily_summary(_read_observations(spark, tables))


def hourly_series_filled(spark: SparkSession, tables: str) -> DataFrame:
    """Resample each location's temperature to an hourly series, filling gaps of up to six hours."""
    return weather.filled_hourly_series(_read_observations(spark, tables))


def rolling_24h_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each location's rolling 24-hour min, max and mean temperature at every observation time."""
    return weather.rolling_temperatures(_read_observations(spark, tables), hours=24)


def area_calendar_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up temperature by ten-degree area and calendar period, without overweighting heavily polled locations."""
    return weather.area_rollup(_read_observations(spark, tables))


def daily_extreme_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Return each day's five warmest, coldest and windiest locations."""
    return weather.daily_extremes(_read_observations(spark, tables))


def hour_of_day_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Find temperatures that deviate strongly from the baseline for their location and hour of day."""
    return weather.hourly_anomalies(_read_observations(spark, tables))


def neighbour_consistency_check(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each location's daily temperature with its neighbours to detect biased or mislocated series."""
    return places.neighbour_deviations(_read_observations(spark, tables))


def interpolate_temperature_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Interpolate daily temperatures onto a quarter-degree grid."""
    return places.temperature_grid(_read_observations(spark, tables))


def group_nearby_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Group locations into connected components, linking neighbours at most 25 km apart."""
    return places.location_groups(_read_observations(spark, tables))


def track_wind_events(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster strong-wind readings adjacent in space and time into events, with their extent and peak."""
    return places.wind_events(_read_observations(spark, tables))


def approx_metric_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate daily quantiles of each metric across all locations."""
    return sketches.metric_quantiles(_read_observations(spark, tables))


def approx_distinct_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Persist daily sketches and use them to estimate the number of distinct locations per period."""
    table = f"{Workspace(spark, tables).database()}.daily_location_sketches"
    sketches.daily_location_sketches(
        _read_observations(spark, tables)
    ).write.saveAsTable(table, format="parquet")
    return sketches.estimate_distinct_locations(spark.table(table))


def approx_busiest_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy hitters: locations that account for a disproportionate share of the processed rows."""
    return sketches.busiest_locations(
        read_table(spark, tables, "processed_observations")
    )


def _read_observations(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "weather_observations")
