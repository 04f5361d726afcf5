"""Streaming jobs, each run until all available input has been processed."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from obslake.operators.records import flatten
from obslake.operators.responses import unwrap_envelopes
from obslake.plans.snapshot import OVERALL, PER_LOCATION, Snapshot
from obslake.queries.workspace import Workspace
from obslake.sources import zones
from obslake.sources.tables import read_table, stream_table
from obslake.sources.warehouse import read_warehouse
from obslake.streaming import health, weather
from obslake.streaming.lake import (
    land_response_stream,
    load_new_observations,
    maintain_latest_snapshot,
    transform_new_files,
)

RESTART_AT = datetime(2026, 1, 13, tzinfo=UTC)


def ingest_responses_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream responses into the raw zone, deduplicated by poll, and return the zone's records."""
    workspace = Workspace(spark, tables)
    responses = stream_table(spark, tables, "api_responses")
    land_response_stream(
        responses, workspace.root, workspace.path("progress")
    ).awaitTermination()
    return unwrap_envelopes(zones.read_raw_bodies(spark, workspace.path("raw")))


def transform_incremental(
    spark: SparkSession, tables: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Transform the files that landed before ``restart_at``, then restart from the checkpoint to process the rest."""
    workspace = Workspace(spark, tables)
    raw_path, output_path, quarantine_path, checkpoint_path = map(
        workspace.path, ("raw", "processed", "quarantine", "progress")
    )
    for arrival_filter in (
        col("landed_at") < restart_at,
        col("landed_at") >= restart_at,
    ):
        workspace.unpack_raw_zone(arrival_filter)
        transform_new_files(
            spark, raw_path, output_path, quarantine_path, checkpoint_path
        ).awaitTermination()
    return zones.scan_processed(spark, output_path, by_day=True)


def stream_dedupe_to_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """Stream processed rows into the warehouse, deduplicating rows that are appended more than once."""
    workspace = Workspace(spark, tables)
    table = f"{workspace.database()}.weather_observations"
    processed_df = stream_table(spark, tables, "processed_observations")
    load_new_observations(
        processed_df, table, workspace.path("without_time"), workspace.path("progress")
    ).awaitTermination()
    return read_warehouse(spark, table)


def stream_latest_observation(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a snapshot of the latest overall observation, so the dashboard can avoid scanning the history."""
    workspace = Workspace(spark, tables)
    snapshot = Snapshot(
        spark, workspace.path("latest"), workspace.database(), scopes=[OVERALL]
    )
    processed_df = stream_table(spark, tables, "processed_observations")
    maintain_latest_snapshot(
        processed_df, snapshot, workspace.path("progress")
    ).awaitTermination()
    return snapshot.read(OVERALL)


def stream_latest_per_location(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the latest observation for each location directly from the raw record stream."""
    workspace = Workspace(spark, tables)
    snapshot = Snapshot(
        spark,
        workspace.path("current_conditions"),
        workspace.database(),
        scopes=[PER_LOCATION],
    )
    observations = flatten(stream_table(spark, tables, "raw_records"))
    maintain_latest_snapshot(
        observations, snapshot, workspace.path("progress")
    ).awaitTermination()
    return snapshot.read(PER_LOCATION)


def stream_hourly_aggregates(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain hourly weather aggregates per location, updating them when late data arrives."""
    output_path, checkpoint_path = map(
        Workspace(spark, tables).path, ("hourly", "progress")
    )
    weather.maintain_hourly(
        stream_table(spark, tables, "weather_observations"),
        output_path,
        checkpoint_path,
    ).awaitTermination()
    return weather.read_hourly(spark, output_path)


def stream_wind_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain one alert per strong-wind period at each location, extending or merging alerts as readings arrive."""
    output_path, checkpoint_path = map(
        Workspace(spark, tables).path, ("alerts", "progress")
    )
    observations = stream_table(spark, tables, "weather_observations")
    weather.maintain_wind_alerts(
        observations, output_path, checkpoint_path
    ).awaitTermination()
    return weather.read_wind_alerts(spark, output_path)


def stream_endpoint_failure_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain each endpoint's failure rate over sliding three-hour windows."""
    output_path, checkpoint_path = map(
        Workspace(spark, tables).path, ("failure_rates", "progress")
    )
    responses = stream_table(spark, tables, "api_responses")
    load_targets = partial(read_table, spark, tables, "poll_targets")
    health.maintain_failure_rates(
        responses, load_targets, output_path, checkpoint_path
    ).awaitTermination()
    return health.read_failure_rates(spark, output_path)


def stream_late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Track ingestion lag and the number of records that miss the transform run at 15 minutes past the hour."""
    output_path, checkpoint_path = map(
        Workspace(spark, tables).path, ("arrivals", "progress")
    )
    raw_objects = stream_table(spark, tables, "raw_objects")
    health.maintain_arrival_lags(
        raw_objects, output_path, checkpoint_path
    ).awaitTermination()
    return health.read_arrival_lags(spark, output_path)
