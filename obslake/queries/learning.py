"""Models trained on the warehouse. Predictive models are applied to held-out days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from obslake.models import climate, humidity, temperature
from obslake.sources.tables import read_table

TRAINING_CUTOFF = date(2026, 1, 1)


def fit_daily_temperature_cycle(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a sinusoid to each location's daily temperature cycle to estimate its mean and amplitude."""
    return temperature.fit_daily_cycle(
        read_table(spark, tables, "weather_observations")
    )


def forecast_next_hour_temperature(
    spark: SparkSession, tables: str, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each location's temperature one poll ahead, and return predictions alongside actual values."""
    return temperature.forecast_next_hour(
        read_table(spark, tables, "weather_observations"), training_cutoff
    )


def predict_next_day_frost(
    spark: SparkSession, tables: str, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each location's frost probability from the previous day, and return it alongside the actual outcome."""
    return temperature.predict_frost(
        read_table(spark, tables, "weather_observations"), training_cutoff
    )


def impute_missing_humidity(
    spark: SparkSession, tables: str, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Impute missing or out-of-range humidity values from the other observation fields."""
    return humidity.impute_humidity(
        read_table(spark, tables, "weather_observations"), training_cutoff
    )


def cluster_location_climates(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster locations into five groups by weather similarity, regardless of geographic position."""
    return climate.cluster_climates(read_table(spark, tables, "weather_observations"))


def score_unusual_observations(
    spark: SparkSession, tables: str, min_score: float = climate.MIN_ANOMALY_SCORE
) -> DataFrame:
    """Rank the readings that are most anomalous for their location and season, for manual review."""
    return climate.rank_anomalies(
        read_table(spark, tables, "weather_observations"), min_score
    )
