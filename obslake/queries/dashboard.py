"""Dashboard queries: latest-observation, nearest-location and point-in-time lookups."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from obslake.operators.latest import get_latest_distinct, get_latest_per_key
from obslake.operators.records import flatten
from obslake.plans import serve
from obslake.plans.snapshot import PER_LOCATION, SNAPSHOT_TABLE, Snapshot, upsert_latest
from obslake.queries.workspace import Workspace
from obslake.reports.places import nearest_conditions
from obslake.reports.requests import conditions_as_of, daily_service_levels
from obslake.sources import catalog, zones
from obslake.sources.scratch import materialize
from obslake.sources.tables import read_table
from obslake.streaming.lake import maintain_latest_snapshot


def serve_latest_observation(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest processed observation with the JSON document that the dashboard displays."""
    database = Workspace(spark, tables).register_in_place(
        "processed_observations", "processed"
    )
    return serve.serve_latest(spark, database, "processed")


def serve_latest_from_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Return the contents of the snapshot view after each of three batches is appended to the processed zone.

    The batches are the processed rows, the flattened raw records, and a replay of the processed rows.
    """
    workspace = Workspace(spark, tables)
    processed_path = workspace.path("processed")
    snapshot = Snapshot(spark, workspace.path("latest"), workspace.database())
    processed_df = read_table(spark, tables, "processed_observations")
    results = []
    for batch_number, batch_df in enumerate(
        [processed_df, flatten(read_table(spark, tables, "raw_records")), processed_df],
        1,
    ):
        zones.append_parquet(batch_df, processed_path)
        maintain_latest_snapshot(
            zones.stream_processed(spark, processed_path),
            snapshot,
            workspace.path("progress"),
        ).awaitTermination()
        snapshot_df = catalog.open_table(spark, f"{snapshot.database}.{SNAPSHOT_TABLE}")
        results.append(
            materialize(
                snapshot_df.select(lit(batch_number).alias("delivery"), "*"), "answers"
            )
        )
    return reduce(DataFrame.union, results)


def preview_processed(spark: SparkSession, tables: str) -> DataFrame:
    """Return ten arbitrary rows of the processed table."""
    database = Workspace(spark, tables).register_in_place(
        "processed_observations", "processed"
    )
    return serve.preview(spark, database, "processed")


def newest_observations(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """Return the ``n`` most recent distinct observations across all locations."""
    return get_latest_distinct(read_table(spark, tables, "processed_observations"), n)


def latest_per_location(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest processed observation for each location."""
    return get_latest_per_key(read_table(spark, tables, "processed_observations"))


def upsert_latest_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Build a per-location snapshot, then upsert the raw records into it without rescanning the history."""
    snapshot = Snapshot(
        spark,
        Workspace(spark, tables).path("current_conditions"),
        scopes=[PER_LOCATION],
    )
    snapshot.fold(read_table(spark, tables, "processed_observations"))
    return upsert_latest(snapshot, flatten(read_table(spark, tables, "raw_records")))


def export_observation_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Export the warehouse as JSON Lines in the dashboard's document format."""
    observations = read_table(spark, tables, "weather_observations")
    return serve.export_documents(
        observations, Workspace(spark, tables).path("documents")
    )


def conditions_as_of_request(spark: SparkSession, tables: str) -> DataFrame:
    """As-of join each logged request to the latest observation at its location, including that observation's age."""
    requests = read_table(spark, tables, "dashboard_requests")
    return conditions_as_of(
        requests, read_table(spark, tables, "weather_observations")
    ).drop("requested_at")


def dashboard_service_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Count the requests per day that had a fresh observation available, only a stale one, or none."""
    requests = read_table(spark, tables, "dashboard_requests")
    return daily_service_levels(
        requests, read_table(spark, tables, "weather_observations")
    )


def nearest_conditions_for_targets(spark: SparkSession, tables: str) -> DataFrame:
    """For each target, return the latest observation from the nearest grid point within 25 km."""
    targets = read_table(spark, tables, "poll_targets")
    return nearest_conditions(
        targets, read_table(spark, tables, "weather_observations")
    )
