"""The typed warehouse table: a timestamp and five doubles per observation, under a catalog name shared by all jobs.

Loads append to the table. A correction rewrites the affected days under ``_rewrites`` in the table's directory and
then swaps the catalog entry, so the table must be read by name rather than by path.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from obslake.schema import OBSERVATION_COLUMNS, WAREHOUSE_SCHEMA
from obslake.sources import catalog, files
from obslake.sources.catalog import quote_identifier, quote_literal
from obslake.sources.versioned import (
    UNPARTITIONED_PART,
    VersionedTable,
    in_parts,
    distinct_partitions,
    utc_day,
)
from obslake.sources.zones import has_unpartitioned_files

DAY_COLUMN = "utc_day"

_REWRITES_DIR = "/_rewrites"
_PUBLISHED_VERSION_PROPERTY = "obslake.rewrite"


def create_warehouse(spark: SparkSession, table: str, by_day: bool = True) -> None:
    """Create the six-column table in its database directory if missing, partitioned by UTC day if ``by_day`` is set.

    The table is external, so if its catalog entry is lost, the existing data is registered again in its current layout.
    """
    catalog.finish_replacement(spark, table)
    if not spark.catalog.tableExists(table):
        database, _, name = table.rpartition(".")
        home = f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{name}"
        files.make_folders(spark, home)
        _create_catalog_entry(spark, table, home, by_day)


def open_warehouse(
    spark: SparkSession, table: str, days: Collection[str] | None = None
) -> DataFrame:
    """Read the table, optionally filtered to the given UTC ``days``. Any interrupted catalog swap is completed first."""
    catalog.finish_replacement(spark, table)
    by_day = DAY_COLUMN in catalog.open_table(spark, table).columns
    _publish_latest_rewrite(spark, table, by_day)
    day_col = col(DAY_COLUMN) if by_day else utc_day("ingested_at")
    return (
        spark.table(table)
        if days is None
        else spark.table(table).filter(day_col.isin(*days))
    )


def read_warehouse(
    spark: SparkSession, table: str, days: Collection[str] | None = None
) -> DataFrame:
    """Return the six observation columns from :func:`open_warehouse`."""
    return open_warehouse(spark, table, days).select(*OBSERVATION_COLUMNS)


def distinct_utc_days(observations: DataFrame) -> list[str]:
    """Return the distinct UTC days of typed observations."""
    return distinct_partitions(observations, utc_day("ingested_at"))


def append_to_warehouse(observations: DataFrame, table: str) -> None:
    """Append typed observations. The table has no key, so rows are not deduplicated."""
    df = observations.select(*OBSERVATION_COLUMNS)
    columns = open_warehouse(df.sparkSession, table).columns
    if DAY_COLUMN in columns:
        df = in_parts(df, utc_day("ingested_at"), DAY_COLUMN)
    with files.own_staging(df.sparkSession):
        df.select(*columns).write.insertInto(table)


def replace_days(
    df: DataFrame, table: str, days: Collection[str], tag: str | None = None
) -> DataFrame:
    """Atomically overwrite ``days`` with ``df`` and return the rows as read back from the table's files.

    Extra columns in ``df`` are stored in those files but not exposed by the table. An unpartitioned table is
    rewritten in full.
    """
    spark = df.sparkSession
    day_col = utc_day("ingested_at")
    current_df = open_warehouse(spark, table)
    by_day = DAY_COLUMN in current_df.columns
    rewrites = open_rewrites_table(spark, table, df.schema, by_day)
    if by_day:
        catalog.describe_external_table(spark, table)
        rewrites.replace(df, days, tag)
    else:
        rewrites.replace(
            df.unionByName(
                current_df.filter(~day_col.isin(*days)), allowMissingColumns=True
            ),
            tag=tag,
        )
    _publish_latest_rewrite(spark, table, by_day)
    return (
        rewrites.read(days) if by_day else rewrites.read().filter(day_col.isin(*days))
    )


def open_rewrites_table(
    spark: SparkSession,
    table: str,
    schema: StructType = WAREHOUSE_SCHEMA,
    by_day: bool = True,
) -> VersionedTable:
    """Return the versioned table that stores the rewritten days of ``table``."""
    return VersionedTable(
        spark,
        _base_location(spark, table) + _REWRITES_DIR,
        schema,
        utc_day("ingested_at") if by_day else None,
    )


def _base_location(spark: SparkSession, table: str) -> str:
    return catalog.table_location(spark, table).partition(f"{_REWRITES_DIR}/")[0]


def _publish_latest_rewrite(spark: SparkSession, table: str, by_day: bool) -> None:
    """Point the catalog entry at the latest rewrite if it is out of date."""
    rewrites = open_rewrites_table(spark, table)
    metadata = catalog.describe_table(spark, table)
    if not by_day:
        for location in set(rewrites.folders().values()) - {metadata["location"]}:
            spark.sql(
                f"ALTER TABLE {quote_identifier(table)} SET LOCATION {quote_literal(location)}"
            )
    elif rewrites.version().number != int(
        metadata.get("table_properties", {}).get(_PUBLISHED_VERSION_PROPERTY, 0)
    ):
        catalog.replace_table_entry(
            spark,
            table,
            lambda name: _create_catalog_entry(
                spark, name, metadata["location"], by_day
            ),
        )


def _create_catalog_entry(
    spark: SparkSession, table: str, home: str, by_day: bool
) -> None:
    quoted_name = quote_identifier(table)
    rewrites = VersionedTable(spark, home + _REWRITES_DIR, WAREHOUSE_SCHEMA)
    create_sql = (
        f"CREATE TABLE {quoted_name} ({WAREHOUSE_SCHEMA.toDDL()}) USING parquet"
    )
    rewritten_dirs = rewrites.folders()
    if (
        not by_day
        or UNPARTITIONED_PART in rewritten_dirs
        or has_unpartitioned_files(spark, home)
    ):
        spark.sql(
            f"{create_sql} LOCATION {quote_literal(rewritten_dirs.get(UNPARTITIONED_PART, home))}"
        )
        return
    # Mark the entry as unpublished until all of its partitions are registered.
    unpublished_clause = f"TBLPROPERTIES ('{_PUBLISHED_VERSION_PROPERTY}' = '-1')"
    spark.sql(
        f"{create_sql} PARTITIONED BY ({DAY_COLUMN} string) {unpublished_clause} LOCATION {quote_literal(home)}"
    )
    spark.catalog.recoverPartitions(table)
    if locations := {
        f"PARTITION ({DAY_COLUMN} = {quote_literal(day)})": quote_literal(path)
        for day, path in rewritten_dirs.items()
    }:
        spark.sql(f"ALTER TABLE {quoted_name} DROP IF EXISTS {', '.join(locations)}")
        spark.sql(
            f"ALTER TABLE {quoted_name} ADD {' '.join(f'{spec} LOCATION {path}' for spec, path in locations.items())}"
        )
    spark.sql(
        f"ALTER TABLE {quoted_name} SET TBLPROPERTIES ('{_PUBLISHED_VERSION_PROPERTY}' = '{rewrites.version().number}')"
    )
