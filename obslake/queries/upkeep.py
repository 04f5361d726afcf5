"""Maintenance queries for the zones and the warehouse: loads, merges, backfills, rewrites and audits."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from obslake.functions.layout import extract_date_parts
from obslake.operators.records import filter_partitioned_objects
from obslake.plans import load, maintain
from obslake.plans.archive import archive_before
from obslake.plans.transform import backfill_days
from obslake.queries.workspace import Workspace
from obslake.reports.zones import misfiled_records, reconcile
from obslake.sources import zones
from obslake.sources.tables import read_table, table_path
from obslake.sources.warehouse import read_warehouse

BACKFILL_DAYS = (date(2026, 1, 6), date(2026, 1, 7), date(2026, 1, 8))
ARCHIVE_BEFORE = datetime(2026, 1, 1, tzinfo=UTC)


def load_warehouse_from_raw(spark: SparkSession, tables: str) -> DataFrame:
    """Validate, flatten and cast the raw objects, and load them directly into a new warehouse table."""
    workspace = Workspace(spark, tables)
    table = f"{workspace.database()}.weather_observations"
    load.load_objects(
        read_table(spark, tables, "raw_objects"), table, workspace.path("quarantine")
    )
    return read_warehouse(spark, table)


def type_processed_for_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """Load the processed zone into a new warehouse table, parsing its time strings into timestamps."""
    table = f"{Workspace(spark, tables).database()}.weather_observations"
    load.load_processed(spark, table_path(tables, "processed_observations"), table)
    return read_warehouse(spark, table)


def merge_processed_into_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the processed zone into the warehouse, so that a reload updates rows instead of duplicating them."""
    workspace = Workspace(spark, tables)
    processed_df = read_table(spark, tables, "processed_observations")
    return load.merge_processed(
        processed_df,
        workspace.warehouse_table("weather_observations"),
        workspace.path("without_key"),
    )


def archive_old_observations(
    spark: SparkSession, tables: str, cutoff: datetime = ARCHIVE_BEFORE
) -> DataFrame:
    """Run the archive job twice, and return the warehouse and archive rows labeled by ``stored_in``."""
    workspace = Workspace(spark, tables)
    warehouse_table, archive_table = map(
        workspace.warehouse_table, ("weather_observations", "observation_archive")
    )
    for _ in range(2):
        archive_before(spark, warehouse_table, archive_table, cutoff)
    recent_df = read_warehouse(spark, warehouse_table).withColumn(
        "stored_in", lit("warehouse")
    )
    return recent_df.union(
        read_warehouse(spark, archive_table).withColumn("stored_in", lit("archive"))
    )


def backfill_processed_days(
    spark: SparkSession, tables: str, days: Collection[date] = BACKFILL_DAYS
) -> DataFrame:
    """Backfill the given day partitions of the processed zone from the raw table, and return the whole zone."""
    processed_path = Workspace(spark, tables).path("processed")
    processed_df = read_table(spark, tables, "processed_observations")
    zones.write_partitioned(
        processed_df.withColumns(extract_date_parts("ingested_at")), processed_path
    )
    backfill_days(read_table(spark, tables, "raw_records"), processed_path, days)
    return zones.scan_processed(spark, processed_path, by_day=True)


def dedupe_processed_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the processed zone after repeated appends, and return each row's occurrence count."""
    workspace = Workspace(spark, tables)
    database = workspace.register_in_place("processed_observations", "processed")
    return maintain.dedupe_table(
        spark, f"{database}.processed", workspace.path("processed")
    )


def compact_raw_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the one-file-per-poll raw zone into a few large files, and return daily counts covering every object."""
    workspace = Workspace(spark, tables)
    objects = filter_partitioned_objects(read_table(spark, tables, "raw_objects"))
    return maintain.compact_objects(
        objects, workspace.path("raw"), workspace.path("unreadable")
    )


def reconcile_raw_with_processed(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the zones by day, reporting unprocessed raw records, orphaned processed rows and duplicates."""
    return reconcile(
        read_table(spark, tables, "raw_records"),
        read_table(spark, tables, "processed_observations"),
    )


def find_misfiled_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw records whose day partition does not match their timestamp."""
    return misfiled_records(read_table(spark, tables, "raw_records"))
