"""Catalog and metadata queries: crawls, partitions, inventory and schema drift."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, octet_length

from obslake.operators.schemas import field_types
from obslake.plans import crawl
from obslake.queries.workspace import Workspace
from obslake.reports.zones import (
    inventory,
    partition_sizes,
    refresh_worklist,
    schema_drift,
)
from obslake.schema import DATE_PARTS, RAW_SCHEMA
from obslake.sources import catalog, zones
from obslake.sources.listing import list_objects
from obslake.sources.tables import read_table, create_small_dataframe


def crawl_raw_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Register the raw JSON in the catalog, and list the inferred fields and the partition columns."""
    workspace = Workspace(spark, tables)
    inferred_schema = crawl.crawl_raw(
        spark, workspace.database(), workspace.unpack_raw_zone()
    ).found
    fields = [
        (path, False, data_type)
        for path, data_type in field_types(inferred_schema).items()
    ]
    partition_fields = [(column, True, "string") for column in DATE_PARTS]
    return create_small_dataframe(
        spark,
        fields + partition_fields,
        "field_path string, is_partition boolean, data_type string",
    )


def evolve_raw_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Crawl a raw table whose catalog schema is out of date, and list the schema changes."""
    workspace = Workspace(spark, tables)
    database = workspace.database()
    raw_path = workspace.unpack_raw_zone()
    known_schema = workspace.cataloged_schema("raw")
    crawl.catalog_raw(spark, database, raw_path, known_schema)
    changes = crawl.crawl_raw(spark, database, raw_path, known=known_schema).changes
    return create_small_dataframe(
        spark,
        changes,
        "field_path string, change string, old_type string, new_type string",
    )


def sync_raw_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Sync the partition registry with the object keys, and report which partitions were added or removed."""
    registry = crawl.open_partition_registry(
        spark, Workspace(spark, tables).path("partitions")
    )
    registry.replace(read_table(spark, tables, "catalog_partitions"))
    return crawl.sync_partitions(read_table(spark, tables, "raw_objects"), registry)


def register_lake_tables(
    spark: SparkSession, tables: str, project: str = "demo-weather"
) -> DataFrame:
    """Register the raw and processed zones as catalog tables, and return their metadata and row counts."""
    workspace = Workspace(spark, tables)
    zones.write_raw(read_table(spark, tables, "raw_records"), workspace.path("raw"))
    zones.append_parquet(
        read_table(spark, tables, "processed_observations"), workspace.path("processed")
    )
    summaries = (
        _summarize_table(spark, table)
        for table in crawl.register_lake(spark, workspace.root, project)
    )
    return reduce(DataFrame.unionByName, summaries)


def list_zone_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Report the object count, total bytes and latest arrival time for each directory in the landing area."""
    return inventory(
        read_table(spark, tables, "raw_objects").withColumn(
            "size_bytes", octet_length("body")
        )
    )


def raw_partition_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Report files and bytes per partition of a raw zone with one file per poll, to find compaction candidates."""
    workspace = Workspace(spark, tables)
    table = catalog.register_table(
        spark,
        workspace.database(),
        workspace.unpack_raw_zone(packed=False),
        "json",
        RAW_SCHEMA,
        by_day=True,
    )
    return partition_sizes(
        catalog.discover_partitions(spark, table),
        list_objects(spark, workspace.root, "raw/"),
    )


def days_to_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """For each hourly run, list the days to reprocess because they received new objects since the previous run."""
    return refresh_worklist(read_table(spark, tables, "raw_objects"))


def schema_drift_history(spark: SparkSession, tables: str) -> DataFrame:
    """Report when each source field appeared, disappeared or changed JSON type, and how often it occurs."""
    return schema_drift(read_table(spark, tables, "raw_objects"))


def _summarize_table(spark: SparkSession, table: str) -> DataFrame:
    metadata = catalog.describe_table(spark, table)
    return spark.table(table).agg(
        lit(metadata["table_name"]).alias("table_name"),
        lit(metadata["schema_name"]).alias("database_name"),
        lit(metadata["provider"]).alias("file_format"),
        lit(",".join(metadata.get("partition_columns", []))).alias("partition_columns"),
        count("*").alias("row_count"),
        count("ingested_at").alias("timed_rows"),
    )
