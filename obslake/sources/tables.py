"""The lake's data exchange tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_millis
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from obslake.schema import PROCESSED_SCHEMA, WAREHOUSE_SCHEMA
from obslake.sources import files

SCHEMAS = {
    "poll_targets": (
        "target_id bigint, label string, base_url string, latitude double, longitude double, "
        "variables array<string>, enabled boolean"
    ),
    "api_responses": (
        "poll_id bigint, target_id bigint, polled_at timestamp, status int, elapsed_ms int, body binary"
    ),
    "raw_objects": "object_key string, landed_at timestamp, body string",
    "raw_records": (
        "ingested_at string, source string, payload struct<latitude: double, longitude: double, "
        "current: struct<temperature_2m: double, wind_speed_10m: double, relative_humidity_2m: bigint>>, "
        "year string, month string, day string"
    ),
    "processed_observations": PROCESSED_SCHEMA,
    "weather_observations": WAREHOUSE_SCHEMA,
    "observation_archive": WAREHOUSE_SCHEMA,
    "dashboard_requests": "request_id bigint, requested_at timestamp, latitude double, longitude double",
    "catalog_fields": "table_name string, field_path string, data_type string",
    "catalog_partitions": "table_name string, year string, month string, day string",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def file_stream_options(scheduled: bool) -> dict[str, str]:
    """Return file stream options that never skip a file by age, even one copied in with its original timestamp.

    A backlog is processed in bounded micro-batches. A ``scheduled`` stream runs one batch per trigger, so it must
    read all available files or it would fall permanently behind.
    """
    return {"maxFileAge": "36500d"} | (
        {} if scheduled else {"maxFilesPerTrigger": "10000"}
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, scheduled: bool = False
) -> DataFrame:
    """Read a table as a file stream. This is the streaming equivalent of :func:`read_table`."""
    # The file stream source rejects a plain path to a single file, but accepts a glob matching only that path.
    pattern = table_path(folder, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**file_stream_options(scheduled))
        .parquet(pattern)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows. Using Arrow avoids launching one Python task per core."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_parquet(
    spark: SparkSession,
    folders: Iterable[str],
    schema: StructType | str,
    since: int | None = None,
) -> DataFrame:
    """Read the Parquet ``folders`` that exist, or return an empty DataFrame if none do.

    If ``since`` is given, files are filtered with :func:`modified_since`.
    """
    existing_folders = [folder for folder in folders if files.exists(spark, folder)]
    if not existing_folders:
        return create_small_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema)
        .parquet(*existing_folders)
        .where(modified_since(since))
    )


def modified_since(epoch_millis: int | None) -> Column:
    """Return a scan filter that prunes files modified before ``epoch_millis``. ``None`` matches all files."""
    return (
        lit(True)
        if epoch_millis is None
        else unix_millis("_metadata.file_modification_time") >= epoch_millis
    )
