"""Streaming jobs that monitor the lake's health: endpoint failure rates and record arrival lag."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from obslake.functions.documents import get_string
from obslake.functions.polls import failed
from obslake.functions.times import (
    REFRESH_MINUTE,
    epoch_hour,
    hour_start,
    next_run_time,
    parse_instant,
    seconds_between,
)
from obslake.operators.records import with_parsed_json
from obslake.operators.responses import deduplicate_polls
from obslake.sources.scratch import cached
from obslake.sources.versioned import VersionedTable, utc_day, utc_hour
from obslake.streaming.batches import (
    BatchAttempt,
    merge_partial_aggregates,
    first_sightings,
    for_each_batch,
)

_WINDOWS_SCHEMA = (
    "endpoint string, window_start timestamp, polls bigint, failures bigint"
)
_ARRIVALS_SCHEMA = (
    "hour_start timestamp, records bigint, late_records bigint, max_lag_seconds bigint"
)


def maintain_failure_rates(
    responses_df: DataFrame,
    load_targets: Callable[[], DataFrame],
    table_path: str,
    progress: str,
    every: str | None = None,
    window_hours: int = 3,
) -> StreamingQuery:
    """Count each endpoint's deduplicated polls and failures in sliding windows that start every hour.

    Targets are reloaded for every batch.
    """
    table = _window_table(responses_df.sparkSession, table_path)

    def merge_batch(batch_df: DataFrame, attempt: BatchAttempt) -> None:
        polls_df = deduplicate_polls(
            batch_df.select(
                "poll_id", "target_id", "polled_at", failed().alias("failed")
            )
        )
        keys = ["poll_id", "polled_at"]
        with first_sightings(
            polls_df, progress, attempt.tag, keys, utc_hour("polled_at")
        ) as flagged_df:
            windows_df = (
                flagged_df.filter("is_new")
                .groupBy("target_id", epoch_hour("polled_at").alias("hour"))
                .agg(count("*").alias("polls"), count_if("failed").alias("failures"))
                .join(
                    load_targets().select("target_id", "base_url"), "target_id", "left"
                )
                .withColumn(
                    "first_hour",
                    expr(f"explode(sequence(hour - {window_hours - 1}, hour))"),
                )
                .groupBy(
                    coalesce("base_url", lit("unknown")).alias("endpoint"),
                    hour_start(col("first_hour")).alias("window_start"),
                )
                .agg(F.sum("polls").alias("polls"), F.sum("failures").alias("failures"))
            )
            merge_partial_aggregates(
                table, windows_df, ["endpoint", "window_start"], attempt.tag
            )

    return for_each_batch(responses_df, progress, merge_batch, every)


def read_failure_rates(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the windowed counts written by :func:`maintain_failure_rates` and add ``failure_rate``."""
    return (
        _window_table(spark, table_path)
        .read()
        .withColumn("failure_rate", expr("failures / polls"))
    )


def maintain_arrival_lags(
    objects_df: DataFrame,
    table_path: str,
    progress: str,
    every: str | None = None,
    run_minute: int = REFRESH_MINUTE,
) -> StreamingQuery:
    """Count total and late records per ``ingested_at`` hour. A record is late if it lands after its hourly run was due.

    Objects are never delivered twice, so this is a plain streaming aggregation with one state row per hour.
    """
    table = _arrival_table(objects_df.sparkSession, table_path)
    due_at = next_run_time("stamped_at", run_minute)
    hourly_df = (
        with_parsed_json(objects_df)
        .withColumn("stamp", get_string("document", "$.ingested_at"))
        .withColumn("stamped_at", parse_instant(col("stamp")))
        .filter("stamped_at IS NOT NULL")
        .groupBy(hour_start(epoch_hour("stamped_at")).alias("hour_start"))
        .agg(
            count("*").alias("records"),
            count_if(col("landed_at") > due_at).alias("late_records"),
            F.max(seconds_between("stamped_at", "landed_at")).alias("max_lag_seconds"),
        )
    )

    def upsert_batch(updates_df: DataFrame, _: BatchAttempt) -> None:
        with cached(updates_df):
            table.upsert(updates_df, ["hour_start"])

    return for_each_batch(
        hourly_df, progress, upsert_batch, every, output_mode="update"
    )


def read_arrival_lags(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the hourly metrics written by :func:`maintain_arrival_lags`."""
    return _arrival_table(spark, table_path).read()


def _window_table(spark: SparkSession, table_path: str) -> VersionedTable:
    return VersionedTable(spark, table_path, _WINDOWS_SCHEMA, utc_hour("window_start"))


def _arrival_table(spark: SparkSession, table_path: str) -> VersionedTable:
    return VersionedTable(spark, table_path, _ARRIVALS_SCHEMA, utc_day("hour_start"))
