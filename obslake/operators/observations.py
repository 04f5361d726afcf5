"""Cleaned and aggregated views of the warehouse, used as inputs to reports and models."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, pmod, xxhash64

from obslake.functions.readings import all_not_null, is_plausible
from obslake.functions.times import epoch_hour, utc_date
from obslake.schema import LOCATION, OBSERVATION_COLUMNS

# Partition keys for per-location windows over hourly rows. Using only the double columns would cause another shuffle.
HOURLY_SERIES_KEYS = ("location_hash", *LOCATION)

_ROWS_PER_TASK = 400_000
_MAX_SALT_BUCKETS = 256
_SAMPLE_ROWS = 8_000
_HOT_ROW_MIN_SAMPLE_COUNT = 8


def filter_with_time_and_location(observations: DataFrame) -> DataFrame:
    """Return rows with a non-null timestamp and location, including duplicates."""
    return observations.select(*OBSERVATION_COLUMNS).filter(
        all_not_null(["ingested_at", *LOCATION])
    )


def distinct_temperature_readings(observations: DataFrame) -> DataFrame:
    """Return distinct rows with a timestamp, location and plausible temperature. Deduplication starts map-side."""
    return _filter_plausible_temperatures(observations).distinct()


def aggregate_hourly_temperatures(observations: DataFrame) -> DataFrame:
    """Compute the ``readings`` count and mean ``temperature_c`` per location and epoch ``hour``.

    Each location has at most one row per hour, so per-location windows are safe even on skewed input. The result is
    partitioned by ``location_hash``, with the partition count scaled to the input size, so windows partitioned by
    ``HOURLY_SERIES_KEYS`` need no further shuffle. ``observations`` is counted and sampled, so pass a stored table
    rather than an expensive view.
    """
    count = observations.count()
    num_partitions = max(
        observations.sparkSession.sparkContext.defaultParallelism,
        math.ceil(count / _ROWS_PER_TASK),
    )
    # Salt the key to spread a skewed hour across tasks. Duplicates get the same salt, so they are still deduplicated.
    keys = {
        "hour": epoch_hour("ingested_at"),
        "share": pmod(
            xxhash64(*OBSERVATION_COLUMNS), min(num_partitions, _MAX_SALT_BUCKETS)
        ),
    }
    partial_sums = (
        _deduplicate_hot_rows(_filter_plausible_temperatures(observations), count)
        .withColumns(keys)
        .repartition(num_partitions, *LOCATION, *keys)
        .distinct()
        .groupBy(*LOCATION, *keys)
        .agg(F.count("*").alias("readings"), F.sum("temperature_c").alias("total_c"))
    )
    return (
        partial_sums.withColumn("location_hash", F.hash(*LOCATION))
        .repartition(num_partitions, "location_hash")
        .groupBy(*HOURLY_SERIES_KEYS, "hour")
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("total_c") / F.sum("readings")).alias("temperature_c"),
        )
        .select(*LOCATION, "hour", "readings", "temperature_c", "location_hash")
    )


def aggregate_daily_temperatures(observations: DataFrame) -> DataFrame:
    """Compute ``mean_c``, ``min_c`` and ``max_c`` per location and UTC ``obs_date``."""
    return (
        distinct_temperature_readings(observations)
        .groupBy(*LOCATION, utc_date("ingested_at").alias("obs_date"))
        .agg(
            avg("temperature_c").alias("mean_c"),
            F.min("temperature_c").alias("min_c"),
            F.max("temperature_c").alias("max_c"),
        )
    )


def _filter_plausible_temperatures(observations: DataFrame) -> DataFrame:
    return filter_with_time_and_location(observations).filter(
        is_plausible("temperature_c")
    )


def _deduplicate_hot_rows(df: DataFrame, count: int) -> DataFrame:
    """Deduplicate rows whose duplicates make up about 0.1% of ``count`` or more and would skew a single task.

    Hot rows are detected from a bounded sample. Other rows keep their duplicates, so scan tasks need not hold them
    in memory.
    """
    row_hash = xxhash64(*df.columns)
    sample_counts = (
        df.sample(_SAMPLE_ROWS / max(count, _SAMPLE_ROWS), seed=0)
        .groupBy(row_hash)
        .count()
    )
    hot_hashes = [
        value
        for value, _ in sample_counts.filter(
            col("count") >= _HOT_ROW_MIN_SAMPLE_COUNT
        ).collect()
    ]
    if not hot_hashes:
        return df
    return df.filter(~row_hash.isin(hot_hashes)).union(
        df.filter(row_hash.isin(hot_hashes)).distinct()
    )
