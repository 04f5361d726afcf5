"""Batch transforms of the typed raw table."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from obslake.functions.documents import is_object
from obslake.functions.layout import extract_date_parts, filed_under
from obslake.functions.times import iso_utc, parse_instant
from obslake.operators.records import (
    flatten,
    flatten_validated_records,
    split_outputs,
    with_parsed_json,
)
from obslake.plans.crawl import crawl_raw
from obslake.schema import DATE_PARTS, RAW_SCHEMA, WEATHER_MAPPING, FieldMapping
from obslake.sources import catalog, zones
from obslake.sources.scratch import cached, stored

log = logging.getLogger(__name__)

STAGED_SCHEMA = StructType(list(RAW_SCHEMA)).add("original_text", "string")


def transform_table(
    spark: SparkSession,
    job_name: str,
    source_database: str,
    source_table: str,
    target_path: str,
    mapping: FieldMapping = WEATHER_MAPPING,
) -> None:
    """Flatten the entire raw catalog table and append it to a zone, matching its partitioning, without a shuffle.

    Every JSON object produces a row, even if fields are missing. Values are parsed using the mapping's types rather
    than those inferred by a crawl. Records that are not JSON objects are logged and listed in ``target_path/_skipped``.

    Not idempotent: every run appends all records. For an idempotent job, see :func:`write_daily_partitions`.
    """
    qualified_name = f"{source_database}.{source_table}"
    raw_df = catalog.open_table(spark, qualified_name)
    metadata = catalog.describe_table(spark, qualified_name)
    spark.sparkContext.setJobDescription(job_name)
    try:
        if metadata.get("provider", "").lower() == "json" and metadata.get(
            "partition_columns"
        ) == list(DATE_PARTS):
            days = [
                day
                for (day,) in spark.sql(
                    f"SHOW PARTITIONS {catalog.quote_identifier(qualified_name)}"
                ).collect()
            ]
            with cached(
                zones.list_day_objects(spark, metadata["location"], days)
            ) as listing:
                _append_objects(
                    zones.read_raw_bodies(spark, metadata["location"], days, listing),
                    target_path,
                    mapping,
                )
        else:
            _append_observations(
                flatten(
                    raw_df,
                    mapping,
                    keep=[column for column in DATE_PARTS if column in raw_df.columns],
                ),
                target_path,
            )
    finally:
        spark.sparkContext.setJobDescription(None)
    catalog.refresh_table_for_path(spark, source_database, target_path)
    log.info("%s appended %s to %s", job_name, qualified_name, target_path)


def crawl_and_transform(
    spark: SparkSession, root: str, database: str, target_path: str
) -> DataFrame:
    """Crawl ``root/raw``, run :func:`transform_table` on the registered table, and return the target zone's rows."""
    catalog.create_database(spark, database, f"{root}/warehouse")
    crawl_raw(spark, database, f"{root}/raw")
    transform_table(spark, "transform", database, "raw", target_path)
    return zones.scan_processed(spark, target_path)


def write_daily_partitions(
    raw_df: DataFrame,
    path: str,
    mode: zones.WriteMode = "replace_days",
    mapping: FieldMapping = WEATHER_MAPPING,
) -> None:
    """Flatten raw records and write them to the same date partitions they have in the raw zone."""
    partition_columns = [column for column in DATE_PARTS if column in raw_df.columns]
    zones.write_partitioned(
        flatten(raw_df, mapping, keep=partition_columns), path, mode
    )


def backfill_days(
    raw_df: DataFrame,
    path: str,
    days: Collection[date],
    mapping: FieldMapping = WEATHER_MAPPING,
) -> None:
    """Rebuild ``days`` of the processed zone. Other days, and days without raw records, are left unchanged."""
    write_daily_partitions(
        raw_df.filter(filed_under().isin([day.isoformat() for day in days])),
        path,
        "replace_days",
        mapping,
    )


def restage_raw(raw_df: DataFrame, root: str, prefix: str = "staging") -> None:
    """Copy raw records to ``root/prefix`` with timestamps normalized to UTC, partitioned by their UTC date.

    The original timestamp string is preserved in ``original_text``. Records with a missing or unparseable timestamp
    are written to ``root/quarantine/prefix``.
    """
    timestamp = parse_instant(col("ingested_at"))
    staged_df = raw_df.filter(timestamp.isNotNull()).withColumn("instant", timestamp)
    staged_df = staged_df.select(
        iso_utc("instant").alias("ingested_at"),
        "source",
        "payload",
        col("ingested_at").alias("original_text"),
    )
    zones.write_raw(
        staged_df.withColumns(extract_date_parts("ingested_at")), f"{root}/{prefix}"
    )
    zones.set_aside(raw_df.filter(timestamp.isNull()), f"{root}/quarantine/{prefix}")


def _append_objects(records: DataFrame, path: str, mapping: FieldMapping) -> None:
    validated_df = with_parsed_json(records).withColumn(
        "reason", when(~is_object("document"), "malformed_json")
    )
    with stored(
        flatten_validated_records(validated_df, mapping), "records"
    ) as parsed_df:
        observations, skipped_df = split_outputs(parsed_df)
        _append_observations(observations, path)
        if skipped_count := skipped_df.count():
            zones.set_aside(skipped_df, f"{path}/_skipped")
            log.warning(
                "%d records are no JSON object and gave no row; see %s/_skipped",
                skipped_count,
                path,
            )


def _append_observations(observations: DataFrame, path: str) -> None:
    """Append rows in the zone's layout, deriving partition columns from ``ingested_at`` if needed."""
    if not zones.is_date_partitioned(observations.sparkSession, path):
        zones.append_parquet(observations.drop(*DATE_PARTS), path)
    elif set(DATE_PARTS) <= set(observations.columns):
        zones.write_partitioned(observations, path)
    else:
        zones.write_partitioned(
            observations.withColumns(extract_date_parts("ingested_at")), path
        )
