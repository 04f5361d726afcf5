"""Serving layer for the dashboard: latest-observation lookups and JSON document exports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from obslake.functions.documents import to_json_document
from obslake.functions.layout import filed_under
from obslake.functions.times import iso_utc
from obslake.operators.latest import latest
from obslake.plans.snapshot import OVERALL, PER_LOCATION, SNAPSHOT_TABLE
from obslake.schema import DATE_PARTS, OBSERVATION_COLUMNS, PROCESSED_SCHEMA
from obslake.sources.catalog import describe_table, list_partitions, open_table

log = logging.getLogger(__name__)

NO_DATA_MESSAGE = "no data yet"


def serve_latest(
    spark: SparkSession, database: str, table: str = "processed"
) -> DataFrame:
    """Return the latest row of a catalog table with its JSON ``document``.

    An empty table logs a warning and returns no rows; a missing table raises ``TableNotReady``. Every file in the
    table is opened, so frequent readers should use :func:`serve_from_snapshot`.
    """
    observations = open_table(spark, f"{database}.{table}")
    if observations.isEmpty():
        log.warning("%s.%s: %s", database, table, NO_DATA_MESSAGE)
    elif describe_table(spark, f"{database}.{table}").get("partition_columns") == list(
        DATE_PARTS
    ):
        observations = _filter_since_last_partition(
            observations, list_partitions(spark, f"{database}.{table}")
        )
    return latest(observations).withColumn(
        "document", to_json_document(PROCESSED_SCHEMA)
    )


def serve_from_snapshot(
    spark: SparkSession, database: str, location: tuple[float, float] | None = None
) -> DataFrame:
    """Like :func:`serve_latest`, but read from the snapshot, either overall or for a (latitude, longitude) pair.

    No historical files are read. Returns no rows if the snapshot is empty or the location has never reported.
    """
    snapshot_df = open_table(spark, f"{database}.{SNAPSHOT_TABLE}")
    if location is None:
        snapshot_df = snapshot_df.filter(snapshot_df.scope == OVERALL)
    else:
        latitude, longitude = location
        snapshot_df = snapshot_df.filter(
            (snapshot_df.scope == PER_LOCATION)
            & (snapshot_df.latitude == latitude)
            & (snapshot_df.longitude == longitude)
        )
    if snapshot_df.isEmpty():
        log.warning("%s.%s: %s", database, SNAPSHOT_TABLE, NO_DATA_MESSAGE)
    return snapshot_df.select(*OBSERVATION_COLUMNS).withColumn(
        "document", to_json_document(PROCESSED_SCHEMA)
    )


def preview(
    spark: SparkSession, database: str, table: str = "processed", n: int = 10
) -> DataFrame:
    """Return up to ``n`` arbitrary rows of a catalog table. Spark stops scanning once it reaches the limit."""
    return open_table(spark, f"{database}.{table}").limit(n)


def export_documents(observations: DataFrame, path: str) -> DataFrame:
    """Write observations as JSON Lines to a new directory, and return the rows with their ``document``."""
    formatted_df = observations.select(*OBSERVATION_COLUMNS).withColumn(
        "ingested_at", iso_utc("ingested_at")
    )
    documents = formatted_df.withColumn("document", to_json_document(PROCESSED_SCHEMA))
    documents.select("document").write.text(path)
    return documents


def _filter_since_last_partition(
    observations: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Filter to rows at or after the maximum ``ingested_at`` of the latest day partition.

    Predicate pushdown skips older data using Parquet statistics, but still finds newer rows in the wrong partition.
    """
    last_day = (
        partitions.filter(col("year").rlike(r"\A\d"))
        .agg(F.max(filed_under()))
        .first()[0]
    )
    cutoff = (
        observations.filter(filed_under() == last_day)
        .agg(F.max("ingested_at"))
        .first()[0]
    )
    return (
        observations
        if cutoff is None
        else observations.filter(col("ingested_at") >= cutoff)
    )
