"""Streaming jobs that maintain hourly weather aggregates and strong-wind alerts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from obslake.functions.readings import (
    STRONG_WIND_KMH,
    is_strong_wind,
    null_if_implausible,
)
from obslake.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    epoch_hour,
    epoch_bucket,
    hour_start,
    micros_between,
)
from obslake.operators.observations import filter_with_time_and_location
from obslake.schema import LOCATION, OBSERVATION_COLUMNS
from obslake.sources.scratch import cached
from obslake.sources.versioned import (
    VersionedTable,
    distinct_partitions,
    utc_day,
    utc_hour,
)
from obslake.streaming.batches import (
    BatchAttempt,
    merge_partial_aggregates,
    first_sightings,
    for_each_batch,
)

_HOURLY_SUMS_SCHEMA = (
    "latitude double, longitude double, hour_start timestamp, observations bigint, temperature_sum double, "
    "temperatures bigint, max_wind_kmh double, humidity_sum double, humidities bigint"
)
_ALERTS_SCHEMA = "latitude double, longitude double, started_at timestamp, ended_at timestamp, readings bigint, peak_kmh double"


def maintain_hourly(
    observations: DataFrame, folder: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate by location and UTC hour into ``folder``. Duplicates count once, and late rows update their hour."""
    table = _hourly_table(observations.sparkSession, folder)

    def process_batch(batch_df: DataFrame, attempt: BatchAttempt) -> None:
        deduped_df = filter_with_time_and_location(batch_df).distinct()
        with first_sightings(
            deduped_df,
            progress,
            attempt.tag,
            OBSERVATION_COLUMNS,
            utc_hour("ingested_at"),
        ) as flagged_df:
            sums_df = (
                flagged_df.filter("is_new")
                .groupBy(
                    *LOCATION, hour_start(epoch_hour("ingested_at")).alias("hour_start")
                )
                .agg(
                    count("*").alias("observations"),
                    F.sum(null_if_implausible("temperature_c")).alias(
                        "temperature_sum"
                    ),
                    count(null_if_implausible("temperature_c")).alias("temperatures"),
                    F.max(null_if_implausible("wind_speed_kmh")).alias("max_wind_kmh"),
                    F.sum(null_if_implausible("humidity_pct")).alias("humidity_sum"),
                    count(null_if_implausible("humidity_pct")).alias("humidities"),
                )
            )
            merge_partial_aggregates(
                table,
                sums_df,
                [*LOCATION, "hour_start"],
                attempt.tag,
                maxima=["max_wind_kmh"],
            )

    return for_each_batch(observations, progress, process_batch, every)


def read_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Read the aggregates written by :func:`maintain_hourly`, converting sums to means."""
    sums_df = _hourly_table(spark, folder).read()
    return sums_df.selectExpr(
        *LOCATION,
        "hour_start",
        "observations",
        "try_divide(temperature_sum, temperatures) AS mean_temperature_c",
        "max_wind_kmh",
        "try_divide(humidity_sum, humidities) AS mean_humidity_pct",
    )


def maintain_wind_alerts(
    observations: DataFrame,
    folder: str,
    progress: str,
    every: str | None = None,
    threshold_kmh: float = STRONG_WIND_KMH,
    lull_minutes: int = 90,
) -> StreamingQuery:
    """Sessionize strong-wind readings into alerts per location. A gap longer than ``lull_minutes`` ends a session.

    A late reading can extend an alert or merge two alerts. Alerts are partitioned by end date, and a batch
    overwrites only the partitions in which an alert is inserted, updated or deleted.
    """
    table = _alert_table(observations.sparkSession, folder)
    session_gap = timedelta(minutes=lull_minutes)

    def process_batch(batch_df: DataFrame, attempt: BatchAttempt) -> None:
        strong_wind_df = filter_with_time_and_location(batch_df).filter(
            is_strong_wind(threshold_kmh)
        )
        peaks_df = strong_wind_df.groupBy(*LOCATION, "ingested_at").agg(
            F.max("wind_speed_kmh").alias("peak_kmh")
        )
        day = utc_day("ingested_at")
        with first_sightings(
            peaks_df, progress, attempt.tag, [*LOCATION, "ingested_at"], day
        ) as flagged_df:
            if table.version().tag != attempt.tag and (
                batch_days := distinct_partitions(flagged_df, day)
            ):
                since = date.fromisoformat(batch_days[0]) - timedelta(
                    days=session_gap.days + 1
                )
                _upsert_wind_sessions(
                    table,
                    _preaggregate_sessions(flagged_df, lull_minutes),
                    since,
                    lull_minutes,
                    attempt.tag,
                )

    return for_each_batch(observations, progress, process_batch, every)


def read_wind_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts written by :func:`maintain_wind_alerts`, including those still open."""
    return _alert_table(spark, folder).read()


def _hourly_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, folder, _HOURLY_SUMS_SCHEMA, utc_hour("hour_start"))


def _alert_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, folder, _ALERTS_SCHEMA, utc_day("ended_at"))


def _upsert_wind_sessions(
    table: VersionedTable,
    sessions_df: DataFrame,
    since: date,
    lull_minutes: int,
    tag: str,
) -> None:
    """Merge new sessions into the existing alerts for the same locations that ended on or after ``since``."""
    locations_df = sessions_df.select(*LOCATION).distinct()
    recent_df = table.read([day for day in table.folders() if day >= since.isoformat()])
    existing_df = recent_df.join(locations_df, list(LOCATION), "left_semi")
    with cached(
        _merge_sessions(existing_df.unionByName(sessions_df), lull_minutes).select(
            *existing_df.columns
        )
    ) as merged_df:
        if changed_days := distinct_partitions(
            merged_df.subtract(existing_df).union(existing_df.subtract(merged_df)),
            table.part,
        ):
            unaffected_df = table.read(changed_days).join(
                locations_df, list(LOCATION), "left_anti"
            )
            table.replace(
                unaffected_df.unionByName(
                    merged_df.filter(table.part.isin(changed_days))
                ),
                changed_days,
                tag,
            )


def _preaggregate_sessions(readings_df: DataFrame, lull_minutes: int) -> DataFrame:
    """Reduce hot locations to a few rows using ``lull_minutes`` buckets, whose readings always share a session."""
    return (
        readings_df.groupBy(
            *LOCATION, epoch_bucket("ingested_at", lull_minutes * MINUTE).alias("slot")
        )
        .agg(
            F.min("ingested_at").alias("started_at"),
            F.max("ingested_at").alias("ended_at"),
            count_if("is_new").alias("readings"),
            F.max("peak_kmh").alias("peak_kmh"),
        )
        .drop("slot")
    )


def _merge_sessions(sessions_df: DataFrame, lull_minutes: int) -> DataFrame:
    location_window = Window.partitionBy(*LOCATION).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        location_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_lull",
            micros_between(prev_max_end, "started_at")
            > lull_minutes * MINUTE * MICROS_PER_SECOND,
        )
        .withColumn("spell", count_if("after_lull").over(location_window))
        .groupBy(*LOCATION, "spell")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.max("peak_kmh").alias("peak_kmh"),
        )
    )
