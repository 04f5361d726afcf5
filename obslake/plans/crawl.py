"""Crawlers that sync the catalog with the data files. Missing fields and partitions are logged but not dropped."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import StructType

from obslake.operators.schemas import (
    FieldChange,
    evolve_schema,
    infer_json_schema,
    infer_parquet_schema,
    diff_schemas,
    drop_conflicting_fields,
)
from obslake.schema import DATE_PARTS, PROCESSED_SCHEMA, RAW_SCHEMA
from obslake.sources import catalog, zones
from obslake.sources.scratch import cached, materialize
from obslake.sources.tables import SCHEMAS
from obslake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

PARTITION = ("table_name", *DATE_PARTS)
_PARTITION_KEY_PATTERN = r"\A([^/]+)/year=(\d+)/month=(\d+)/day=(\d+)/"


class Crawl(NamedTuple):
    """The result of a crawl: the inferred schema (``found``) and its ``changes`` relative to the catalog schema."""

    table: str
    found: StructType
    changes: list[FieldChange]
    skipped_records: int = 0


def crawl_raw(
    spark: SparkSession,
    database: str,
    path: str,
    days: zones.Days | None = None,
    known: StructType | None = None,
) -> Crawl:
    """Infer the nested schema of the raw zone's valid records, and register the table with its date partitions.

    If ``days`` is given, only those partitions are read, types can only widen, and no field is reported missing.
    ``known`` overrides the baseline schema. Unlike a table schema, it may have names that differ only in case.
    """
    days = days if days is None else zones.existing_days(spark, path, days)
    with cached(zones.list_day_objects(spark, path, days)) as listing_df:
        inferred = infer_json_schema(
            zones.read_raw_bodies(spark, path, days, listing_df)
        )
    log.info(
        "crawled %d records of %s and skipped %d",
        inferred.records,
        path,
        inferred.skipped,
    )
    return catalog_raw(spark, database, path, inferred.schema, days, known)._replace(
        skipped_records=inferred.skipped
    )


def catalog_raw(
    spark: SparkSession,
    database: str,
    path: str,
    inferred_schema: StructType,
    days: list[str] | None = None,
    known: StructType | None = None,
) -> Crawl:
    """Run only the catalog update of :func:`crawl_raw`, for jobs that have already inferred the partitions' schema."""
    return _update_table(
        spark, database, path, "json", inferred_schema, True, days, known
    )


def crawl_processed(
    spark: SparkSession,
    database: str,
    path: str,
    days: zones.Days | None = None,
    by_day: bool | None = None,
    known: StructType | None = None,
) -> Crawl:
    """Merge the schemas of a zone's Parquet files and register the table. See :func:`crawl_raw` for the options.

    Unless ``by_day`` is given, date partitioning is detected from the directory layout. Raises ``TypeConflict`` if
    the files have conflicting types for a column.
    """
    days = days if days is None else zones.existing_days(spark, path, days)
    inferred_schema = infer_parquet_schema(
        spark, [path] if days is None else [f"{path}/{day}" for day in days]
    )
    by_day = zones.is_date_partitioned(spark, path) if by_day is None else by_day
    return _update_table(
        spark, database, path, "parquet", inferred_schema, by_day, days, known
    )


def build_column_report(spark: SparkSession, crawl_result: Crawl) -> DataFrame:
    """Return the type, schema change and non-null count (``filled_rows``) of each column in a crawled flat table."""
    table_df = catalog.open_table(spark, crawl_result.table)
    present_cols = set(crawl_result.found.names) & set(table_df.columns)
    column_stats = [
        struct(
            lit(path).alias("field_path"),
            lit(new_type).alias("data_type"),
            lit(change).alias("change"),
            count(
                catalog.quote_column(path) if path in present_cols else lit(None)
            ).alias("filled_rows"),
        )
        for path, change, _, new_type in crawl_result.changes
    ]
    return table_df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def register_lake(spark: SparkSession, root: str, project: str) -> list[str]:
    """Register the raw and processed zones in the project's database with their declared schemas, reading no data."""
    database = catalog.database_name(project)
    catalog.create_database(spark, database, f"{root}/warehouse")
    processed_path = f"{root}/processed"
    return [
        catalog.register_table(
            spark, database, f"{root}/raw", "json", RAW_SCHEMA, by_day=True
        ),
        catalog.register_table(
            spark,
            database,
            processed_path,
            "parquet",
            PROCESSED_SCHEMA,
            zones.is_date_partitioned(spark, processed_path),
        ),
    ]


def open_partition_registry(spark: SparkSession, path: str) -> VersionedTable:
    """Open the versioned table that tracks the date partitions of all zones."""
    return VersionedTable(spark, path, SCHEMAS["catalog_partitions"])


def sync_partitions(objects_df: DataFrame, known: VersionedTable) -> DataFrame:
    """Register the partitions parsed from object keys in ``known``, and return the ``state`` of every partition.

    The state is ``new``, ``known`` or ``vanished``, and ``objects`` is the file count. Partition values are compared
    as strings, because ``month=1`` and ``month=01`` are different directories.
    """
    partition_cols = [
        regexp_extract("object_key", _PARTITION_KEY_PATTERN, i).alias(name)
        for i, name in enumerate(PARTITION, 1)
    ]
    discovered_df = objects_df.filter(
        col("object_key").rlike(_PARTITION_KEY_PATTERN)
    ).select(*partition_cols, lit(False).alias("listed"))
    state = (
        when(~col("listed"), "new")
        .when(col("objects") > 0, "known")
        .otherwise("vanished")
    )
    states_df = materialize(
        discovered_df.unionByName(known.read().withColumn("listed", lit(True)))
        .groupBy(*PARTITION)
        .agg(
            bool_or("listed").alias("listed"), count_if(~col("listed")).alias("objects")
        )
        .select(*PARTITION, state.alias("state"), "objects"),
        "partitions",
    )
    if not states_df.filter("state = 'new'").isEmpty():
        known.replace(states_df)
    for partition in (
        states_df.filter("state = 'vanished'").select(*PARTITION).toLocalIterator()
    ):
        log.warning(
            "partition %s/year=%s/month=%s/day=%s has no files; it stays listed",
            *partition,
        )
    return states_df


def _update_table(
    spark: SparkSession,
    database: str,
    path: str,
    file_format: str,
    inferred_schema: StructType,
    by_day: bool,
    days: list[str] | None,
    known: StructType | None,
) -> Crawl:
    old_schema = (
        catalog.registered_schema(spark, catalog.table_name(database, path))
        if known is None
        else known
    )
    is_incremental = days is not None
    schema = drop_conflicting_fields(
        evolve_schema(old_schema, inferred_schema, widen=is_incremental),
        reserved=DATE_PARTS,
    )
    if not schema.fields:
        schema = RAW_SCHEMA if file_format == "json" else PROCESSED_SCHEMA
    table = catalog.register_table(
        spark, database, path, file_format, schema, by_day, days=days
    )
    changes = diff_schemas(old_schema, schema if is_incremental else inferred_schema)
    for change in changes:
        if change.change == "missing":
            log.warning(
                "field %s of %s is in no file any more; it stays in the table",
                change.field_path,
                table,
            )
    return Crawl(table, inferred_schema, changes)
