"""Queries that transform raw records into observations: flattening, validation, repair and the hourly refresh."""

from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from obslake.functions.layout import object_key
from obslake.operators import records
from obslake.plans import quarantine, refresh, transform
from obslake.queries.workspace import Workspace
from obslake.reports import forecasts
from obslake.schema import DATE_PARTS, OBSERVATION_COLUMNS, load_feeds
from obslake.sources import catalog, zones
from obslake.sources.scratch import materialize
from obslake.sources.tables import read_table

FIRST_RUN_AT = datetime(2026, 1, 13, 0, 15, tzinfo=UTC)


def flatten_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten every raw object into an observation, with nulls for missing or malformed fields."""
    return records.flatten_lenient(
        _read_raw_objects(spark, tables), keep=["object_key"]
    )


def flatten_by_source_mapping(
    spark: SparkSession, tables: str, feeds_file: str | None = None
) -> DataFrame:
    """Flatten feeds with different schemas into one table, using the field mapping configured for each source."""
    return records.flatten_by_source(
        _read_raw_objects(spark, tables), load_feeds(feeds_file), keep=["object_key"]
    )


def normalize_reported_units(spark: SparkSession, tables: str) -> DataFrame:
    """Convert readings to °C and km/h. The default transform mislabels payloads that declare other units."""
    return records.normalize_units(
        _read_raw_objects(spark, tables), keep=["object_key"]
    )


def quarantine_invalid_records(spark: SparkSession, tables: str) -> DataFrame:
    """Split the raw objects into valid and invalid ones, and return the invalid ones with their rejection reasons."""
    workspace = Workspace(spark, tables)
    return quarantine.quarantine_objects(
        _read_raw_objects(spark, tables),
        workspace.path("valid"),
        workspace.path("quarantine"),
    )


def replay_repairable_records(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine the invalid objects, and recover those that can be repaired automatically."""
    workspace = Workspace(spark, tables)
    _, invalid_df = records.split_invalid(
        records.with_reason(_read_raw_objects(spark, tables))
    )
    quarantined_df = quarantine.add_to_quarantine(
        invalid_df, workspace.path("quarantine")
    )
    return quarantine.replay_quarantine(
        quarantined_df, workspace.path("recovered")
    ).recovered


def read_raw_day(
    spark: SparkSession, tables: str, day: date = date(2026, 1, 9)
) -> DataFrame:
    """Write the raw table as a partitioned JSON zone, and read back a single day's partition."""
    raw_path = Workspace(spark, tables).path("raw")
    zones.write_raw(read_table(spark, tables, "raw_records"), raw_path)
    return records.flatten(
        zones.read_day(spark, raw_path, day), keep=["source"]
    ).select("source", *OBSERVATION_COLUMNS)


def transform_raw_to_processed(spark: SparkSession, tables: str) -> DataFrame:
    """Append the flattened raw table to the processed zone, and return the whole zone."""
    workspace = Workspace(spark, tables)
    processed_path = workspace.path("processed")
    zones.append_parquet(
        read_table(spark, tables, "processed_observations"), processed_path
    )
    transform.transform_table(
        spark,
        "transform",
        workspace.register_in_place("raw_records", "raw"),
        "raw",
        processed_path,
    )
    return zones.scan_processed(spark, processed_path)


def transform_crawled_raw(spark: SparkSession, tables: str) -> DataFrame:
    """Crawl a raw zone that mixes single-object and JSON Lines files, and transform the cataloged table."""
    workspace = Workspace(spark, tables)
    zones.write_raw(
        read_table(spark, tables, "raw_records"),
        workspace.unpack_raw_zone(packed=False),
    )
    return transform.crawl_and_transform(
        spark, workspace.root, workspace.database(), workspace.path("processed")
    )


def write_processed_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Write the flattened raw table partitioned by day, then overwrite the same partitions, which adds no rows."""
    raw_df = read_table(spark, tables, "raw_records")
    processed_path = Workspace(spark, tables).path("processed")
    transform.write_daily_partitions(raw_df, processed_path, "append")
    transform.write_daily_partitions(raw_df, processed_path, "replace_days")
    return zones.scan_processed(spark, processed_path, by_day=True)


def restage_raw_records(
    spark: SparkSession, tables: str, prefix: str = "staging"
) -> DataFrame:
    """Copy the raw records to ``prefix`` with canonical UTC timestamps, and return their timestamps and object keys."""
    workspace = Workspace(spark, tables)
    transform.restage_raw(
        read_table(spark, tables, "raw_records"), workspace.root, prefix
    )
    staged_df = zones.read_raw(
        spark, workspace.path(prefix), schema=transform.STAGED_SCHEMA
    )
    key_col = object_key("ingested_at", prefix).alias("object_key")
    return staged_df.select("original_text", "ingested_at", *DATE_PARTS, key_col)


def refresh_lake(spark: SparkSession, tables: str) -> DataFrame:
    """Run the hourly refresh twice and return the processed table, which contains each valid object exactly once."""
    workspace = Workspace(spark, tables)
    workspace.unpack_raw_zone()
    database = workspace.database()
    refresh.refresh_lake(spark, workspace.root, database)
    return catalog.open_table(
        spark, refresh.refresh_lake(spark, workspace.root, database).table
    )


def refresh_changed_days(
    spark: SparkSession, tables: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Run four incremental refreshes as objects land, and summarize the day partitions that changed in each run.

    Run 1 sees the objects landed by ``first_run_at``, run 2 those landed by an hour later, and runs 3 and 4 see all.
    """
    workspace = Workspace(spark, tables)
    after_cutoff_flags = [
        (col("landed_at") > first_run_at + timedelta(hours=hours)).cast("int")
        for hours in (0, 1)
    ]
    summaries = []
    for run in (1, 2, 3, 4):
        workspace.unpack_raw_zone(1 + sum(after_cutoff_flags) == run)
        summary_df = refresh.summarize_refresh(
            spark,
            workspace.root,
            refresh.refresh_lake(spark, workspace.root, workspace.database()),
        )
        summaries.append(materialize(summary_df.withColumn("run", lit(run)), "account"))
    total_expr = "processed_rows + quarantined"
    delta_expr = f"{total_expr} - lag({total_expr}, 1, 0) OVER (PARTITION BY year, month, day ORDER BY run) AS new_objects"
    columns = [
        "run",
        *DATE_PARTS,
        delta_expr,
        "processed_rows",
        "quarantined",
        "newest_ingested_at",
    ]
    return reduce(DataFrame.union, summaries).selectExpr(*columns)


def responses_to_dashboard(spark: SparkSession, tables: str) -> DataFrame:
    """Run the pipeline end to end on an empty lake: ingest the responses, refresh, and serve the latest observation."""
    workspace = Workspace(spark, tables)
    return refresh.ingest_and_serve(
        read_table(spark, tables, "api_responses"), workspace.root, workspace.database()
    )


def explode_hourly_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    """Explode the forecast arrays of the raw payloads into a table with one row per forecast hour."""
    table = f"{Workspace(spark, tables).database()}.hourly_forecasts"
    forecasts.hourly_forecasts(_read_raw_objects(spark, tables)).write.saveAsTable(
        table, format="parquet"
    )
    return spark.table(table)


def forecast_error_by_lead(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the error of the feed's temperature forecasts against its later readings, by lead time in hours."""
    return forecasts.forecast_errors(_read_raw_objects(spark, tables))


def _read_raw_objects(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "raw_objects")
