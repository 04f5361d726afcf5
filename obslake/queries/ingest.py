"""Ingestion queries: request building, response decoding and API health."""

from pyspark.sql import DataFrame, SparkSession

from obslake.operators.responses import (
    decode_responses,
    deduplicate_polls,
    with_request_url,
)
from obslake.plans.ingest import land_responses
from obslake.queries.workspace import Workspace
from obslake.reports import polling
from obslake.sources.tables import read_table


def build_request_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Return each target's request URL, or the reason it cannot be polled."""
    return with_request_url(read_table(spark, tables, "poll_targets")).select(
        "target_id", "url", "problem"
    )


def decode_response_bodies(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each poll's body into typed fields, distinguishing weather data, API errors and invalid bodies."""
    decoded_df = decode_responses(
        read_table(spark, tables, "api_responses").select("poll_id", "body")
    )
    return deduplicate_polls(decoded_df)


def ingest_responses_to_raw(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the recorded responses into a raw zone, and return the outcome of each poll."""
    ingest_log = land_responses(
        read_table(spark, tables, "api_responses"), Workspace(spark, tables).root
    )
    return ingest_log.select("poll_id", "outcome", "ingested_at", "object_key")


def poll_health_by_target(spark: SparkSession, tables: str) -> DataFrame:
    """Report poll reliability and latency for each target."""
    return polling.target_health(*_read_targets_and_responses(spark, tables))


def missed_poll_worklist(spark: SparkSession, tables: str) -> DataFrame:
    """List the hour ranges to backfill because an enabled target had no successful poll in them."""
    return polling.missed_polls(*_read_targets_and_responses(spark, tables))


def api_outage_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Find periods in which most of an endpoint's polls failed, with the number of affected targets."""
    return polling.outages(*_read_targets_and_responses(spark, tables))


def target_grid_history(spark: SparkSession, tables: str) -> DataFrame:
    """Persist the history of grid points returned for each target. Responses never echo the requested coordinates."""
    table = f"{Workspace(spark, tables).database()}.target_grid_history"
    history = polling.grid_point_history(read_table(spark, tables, "api_responses"))
    history.write.saveAsTable(table, format="parquet")
    return spark.table(table)


def _read_targets_and_responses(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "poll_targets"), read_table(
        spark, tables, "api_responses"
    )
