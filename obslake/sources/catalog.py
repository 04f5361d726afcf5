"""External tables over the lake's folders. Registering or dropping a table never modifies its data files."""

import json
import posixpath
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, str_to_map
from pyspark.sql.types import StructType

from obslake.errors import LakeError, TableNotReady
from obslake.schema import DATE_PARTS, with_date_partition_fields
from obslake.sources import files
from obslake.sources.zones import RAW_FILE_OPTIONS

_GATHER_FAST_STATS_KEY = "spark.sql.hive.gatherFastStats"


def database_name(project: str) -> str:
    """Return a project's catalog database name, e.g. ``demo_weather_lake`` for ``demo-weather``."""
    return f"{project}_lake".replace("-", "_")


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist. Tables without an explicit path are stored under ``location``."""
    location_literal = quote_literal(files.qualify_path(spark, location))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {location_literal}"
    )


def open_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a catalog table. Raises :class:`TableNotReady` if it is not registered."""
    if not spark.catalog.tableExists(table):
        raise TableNotReady(
            f"table {table} is not in the catalog; crawl or register its zone first"
        )
    spark.catalog.refreshTable(table)
    return spark.table(table)


def registered_schema(spark: SparkSession, table: str) -> StructType:
    """Return the table's schema without partition columns, or an empty schema if it is not registered."""
    finish_replacement(spark, table)
    if not spark.catalog.tableExists(table):
        return StructType()
    return StructType(
        [field for field in spark.table(table).schema if field.name not in DATE_PARTS]
    )


def describe_table(spark: SparkSession, table: str) -> dict:
    """Return the catalog entry, with ``type``, ``provider``, ``location`` and any ``partition_columns``."""
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {quote_identifier(table)} AS JSON").first()[0]
    )


def table_location(spark: SparkSession, table: str) -> str:
    """Return the table's storage location."""
    return describe_table(spark, table)["location"]


def register_table(
    spark: SparkSession,
    database: str,
    path: str,
    file_format: str,
    schema: StructType,
    by_day: bool = False,
    name: str | None = None,
    days: Collection[str] | None = None,
) -> str:
    """Register a folder as an external table, by default named after the folder, and return its qualified name.

    An up-to-date catalog entry is kept and only new date partitions are added. If ``days`` lists their folders,
    they are added directly, without running partition discovery on the zone.
    """
    table = table_name(database, path, name)
    columns = with_date_partition_fields(schema) if by_day else schema
    finish_replacement(spark, table)
    if not spark.catalog.tableExists(table):
        _create_table(spark, table, path, file_format, columns, by_day)
    elif not _is_entry_up_to_date(spark, table, path, file_format, columns):
        # Recreate the entry, because the catalog cannot alter nested fields or types.
        replace_table_entry(
            spark,
            table,
            lambda new: _create_table(spark, new, path, file_format, columns, by_day),
        )
    elif by_day and days is None:
        _recover_partitions(spark, table)
    elif by_day and days:
        spark.sql(
            f"ALTER TABLE {quote_identifier(table)} ADD IF NOT EXISTS {' '.join(map(_partition_clause, days))}"
        )
    open_table(spark, table)
    return table


def register_view(
    spark: SparkSession, name: str, folders: Collection[str], schema: StructType
) -> None:
    """Create the view ``name`` over the Parquet files in ``folders``. An existing view is updated atomically."""
    if folders:
        paths = sorted(files.qualify_path(spark, folder) for folder in folders)
        parent = posixpath.dirname(posixpath.commonprefix(paths))
        pattern = f"{parent}/{{{','.join(path.removeprefix(f'{parent}/') for path in paths)}}}"
        query = f"SELECT {', '.join(map(quote_column, schema.names))} FROM parquet.{quote_column(pattern)}"
    else:
        query = f"SELECT inline(CAST(array() AS array<{schema.simpleString()}>))"
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {quote_identifier(name)} AS {query}"
    )


def replace_table_entry(
    spark: SparkSession, table: str, create: Callable[[str], None]
) -> None:
    """Replace an external table's catalog entry with a staging table built by ``create(name)``.

    The staging table is fully created before the old entry is dropped.
    """
    _drop_entry(spark, _staging_table_name(table))
    create(_staging_table_name(table))
    _drop_entry(spark, table)
    finish_replacement(spark, table)


def finish_replacement(spark: SparkSession, table: str) -> None:
    """Rename the staging table to its final name. This also recovers from an interrupted replacement."""
    if not spark.catalog.tableExists(table) and spark.catalog.tableExists(
        _staging_table_name(table)
    ):
        spark.sql(
            f"ALTER TABLE {quote_identifier(_staging_table_name(table))} RENAME TO {quote_identifier(table)}"
        )


def describe_external_table(spark: SparkSession, table: str) -> dict:
    """Return the catalog entry of a table about to be replaced. Raises :class:`LakeError` if it is not external."""
    entry = describe_table(spark, table)
    if entry["type"] != "EXTERNAL":
        raise LakeError(
            f"{table} is not an external table; replacing its entry could delete its data"
        )
    return entry


def table_name(database: str, path: str, name: str | None = None) -> str:
    """Return the qualified table name for a folder."""
    return f"{database}.{name or path.rstrip('/').rpartition('/')[2]}"


def repoint_table(spark: SparkSession, table: str, path: str) -> None:
    """Point an external table at another location with the same layout. The old files are left in place."""
    entry = describe_external_table(spark, table)
    if entry.get("partition_columns"):
        schema = registered_schema(spark, table)
        database = entry["schema_name"]
        name = entry["table_name"]
        register_table(
            spark, database, path, entry["provider"], schema, by_day=True, name=name
        )
    else:
        spark.sql(
            f"ALTER TABLE {quote_identifier(table)} SET LOCATION {quote_literal(files.qualify_path(spark, path))}"
        )


def refresh_table_for_path(spark: SparkSession, database: str, path: str) -> None:
    """Refresh the table registered for ``path``, if any, to pick up new files and partitions."""
    table = table_name(database, path)
    if table.removeprefix(f"{database}.").isidentifier() and spark.catalog.tableExists(
        table
    ):
        entry = describe_table(spark, table)
        if entry.get("location") == files.qualify_path(spark, path) and entry.get(
            "partition_columns"
        ):
            _recover_partitions(spark, table)
        spark.catalog.refreshTable(table)


def discover_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Register any date partitions missing from the catalog and return all of the table's partitions."""
    _recover_partitions(spark, table)
    return list_partitions(spark, table)


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Return the ``year``, ``month`` and ``day`` of each partition registered in the catalog."""
    values = str_to_map("partition", lit("/"), lit("="))
    partitions = spark.sql(f"SHOW PARTITIONS {quote_identifier(table)}")
    return partitions.select(*(values[part].alias(part) for part in DATE_PARTS))


def quote_identifier(name: str) -> str:
    """Quote each part of a dot-separated name as a SQL identifier."""
    return ".".join(map(quote_column, name.split(".")))


def quote_column(name: str) -> str:
    """Quote a single name, which may contain dots, as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _create_table(
    spark: SparkSession,
    table: str,
    path: str,
    file_format: str,
    columns: StructType,
    by_day: bool,
) -> None:
    clauses = [
        f"CREATE TABLE {quote_identifier(table)} ({columns.toDDL()}) USING {quote_identifier(file_format)}"
    ]
    if file_format == "json":
        options = (
            f"{quote_literal(key)} = {quote_literal(value)}"
            for key, value in RAW_FILE_OPTIONS.items()
        )
        clauses.append(f"OPTIONS ({', '.join(options)})")
    if by_day:
        clauses.append(f"PARTITIONED BY ({', '.join(DATE_PARTS)})")
    spark.sql(
        " ".join(
            [*clauses, f"LOCATION {quote_literal(files.qualify_path(spark, path))}"]
        )
    )
    if by_day:
        _recover_partitions(spark, table)


def _recover_partitions(spark: SparkSession, table: str) -> None:
    """Register date partitions without gathering file stats, which would load a day's full listing into memory."""
    previous_value = spark.conf.get(_GATHER_FAST_STATS_KEY)
    spark.conf.set(_GATHER_FAST_STATS_KEY, False)
    try:
        spark.catalog.recoverPartitions(table)
    finally:
        spark.conf.set(_GATHER_FAST_STATS_KEY, previous_value)


def _drop_entry(spark: SparkSession, table: str) -> None:
    if spark.catalog.tableExists(table):
        describe_external_table(spark, table)
        spark.sql(f"DROP TABLE {quote_identifier(table)}")


def _is_entry_up_to_date(
    spark: SparkSession, table: str, path: str, file_format: str, columns: StructType
) -> bool:
    entry = describe_external_table(spark, table)
    return (
        entry["provider"].lower() == file_format
        and entry["location"] == files.qualify_path(spark, path)
        and spark.table(table).schema.simpleString() == columns.simpleString()
    )


def _staging_table_name(table: str) -> str:
    return f"{table}__next"


def _partition_clause(folder: str) -> str:
    values = (segment.partition("=")[2] for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{part} = {quote_literal(value)}' for part, value in zip(DATE_PARTS, values))})"
