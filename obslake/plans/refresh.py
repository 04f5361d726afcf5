"""The hourly refresh workflow, and the end-to-end pipeline from API responses to the latest observation.

Each refreshed day gets a hidden marker file in its processed partition. The file name contains a digest of the day's
raw file listing, and the file stores the inferred raw schema. Overwriting the partition also deletes its marker.
"""

import json
import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, count_if, isnull, xxhash64
from pyspark.sql.types import StructType

from obslake.functions.layout import DAY_PARTITION_GLOB, day_partition_path
from obslake.operators.records import (
    flatten_validated_records,
    split_outputs,
    with_reason,
)
from obslake.operators.schemas import (
    evolve_schema,
    schema_from_aggregates,
    schema_inference_aggregates,
)
from obslake.plans.crawl import catalog_raw, crawl_processed
from obslake.plans.ingest import land_responses
from obslake.plans.serve import serve_latest
from obslake.schema import (
    DATE_PARTS,
    DEFAULT_SOURCE,
    OBSERVATION_COLUMNS,
    WEATHER_MAPPING,
    FieldMapping,
    with_date_partition_fields,
)
from obslake.sources import catalog, files, zones
from obslake.sources.scratch import cached, stored
from obslake.sources.tables import read_parquet

log = logging.getLogger(__name__)

_MARKER_PREFIX = "/_refreshed-"


class RefreshResult(NamedTuple):
    """The name of the processed ``table`` and the ``days`` that a run overwrote, as partition paths."""

    table: str
    days: list[str]


def refresh_lake(
    spark: SparkSession,
    root: str,
    database: str,
    days: Collection[date] | None = None,
    mapping: FieldMapping = WEATHER_MAPPING,
) -> RefreshResult:
    """Crawl ``root/raw``, transform it into ``root/processed`` and ``root/quarantine/raw``, and crawl the result.

    A run takes the given ``days``, or else those whose raw files were added, changed or removed since they were last
    refreshed. It opens no file of another day, and parses each record once. Both outputs of a day are replaced whole.
    A day that has no raw file left keeps its rows.

    The first step that fails ends the run. Days count as refreshed only at its end, so the next run takes them up.
    """
    raw_path = f"{root}/raw"
    processed_path = f"{root}/processed"
    catalog.create_database(spark, database, f"{root}/warehouse")
    markers = _read_refresh_markers(spark, processed_path)
    with cached(zones.list_day_objects(spark, raw_path, days)) as listing:
        digests = _compute_day_digests(listing)
        pending_days = (
            sorted(digests)
            if days is not None
            else _find_changed_days(digests, markers)
        )
        # Only a full crawl may narrow types and report removed fields; a partial crawl must not.
        crawl_days = (
            None if days is None and len(pending_days) == len(digests) else pending_days
        )
        if (markers or not pending_days) and not spark.catalog.tableExists(
            catalog.table_name(database, raw_path)
        ):
            catalog_raw(
                spark,
                database,
                raw_path,
                _read_recorded_schema(spark, processed_path, markers),
            )
        if pending_days:
            with _parse_and_materialize(
                zones.read_raw_bodies(spark, raw_path, pending_days, listing), mapping
            ) as (parsed_df, inferred_schema):
                catalog_raw(spark, database, raw_path, inferred_schema, crawl_days)
                _replace_outputs(
                    parsed_df, processed_path, f"{root}/quarantine/raw", pending_days
                )

    files.make_folders(spark, processed_path)
    table = crawl_processed(
        spark, database, processed_path, crawl_days, by_day=True
    ).table
    for day in pending_days:
        files.write_note(
            spark,
            f"{processed_path}/{day}{_MARKER_PREFIX}{digests[day]}",
            inferred_schema.json(),
        )
    log.info("refreshed %d of %d days of %s", len(pending_days), len(digests), root)
    return RefreshResult(table, pending_days)


def summarize_refresh(spark: SparkSession, root: str, run: RefreshResult) -> DataFrame:
    """Return the ``processed_rows`` and ``quarantined`` counts and ``newest_ingested_at`` for each day of a run."""
    quarantined_df = read_parquet(
        spark,
        [f"{root}/quarantine/raw"],
        with_date_partition_fields(StructType().add("reason", "string")),
    )
    combined_df = catalog.open_table(spark, run.table).unionByName(
        quarantined_df, allowMissingColumns=True
    )
    refreshed_df = combined_df.filter(day_partition_path().isin(run.days))
    return refreshed_df.groupBy(*DATE_PARTS).agg(
        count_if(isnull("reason")).alias("processed_rows"),
        count("reason").alias("quarantined"),
        F.max("ingested_at").alias("newest_ingested_at"),
    )


def backfill_zone(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    quarantine_path: str,
    days: Collection[date],
    mapping: FieldMapping = WEATHER_MAPPING,
) -> None:
    """Rebuild ``days`` of any processed zone and its quarantine exactly as a refresh would, without a catalog."""
    with cached(zones.list_day_objects(spark, raw_path, days)) as listing:
        if pending_days := sorted(_compute_day_digests(listing)):
            with _parse_and_materialize(
                zones.read_raw_bodies(spark, raw_path, pending_days, listing), mapping
            ) as (parsed_df, _):
                _replace_outputs(
                    parsed_df, processed_path, quarantine_path, pending_days
                )


def ingest_and_serve(
    responses: DataFrame, root: str, database: str, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Ingest responses, refresh the lake, and return the latest observation with raw and processed row counts."""
    spark = responses.sparkSession
    land_responses(responses, root, source=source)
    processed_df = catalog.open_table(spark, refresh_lake(spark, root, database).table)
    raw_df = zones.read_raw_bodies(spark, f"{root}/raw")
    return serve_latest(spark, database).select(
        *OBSERVATION_COLUMNS,
        raw_df.agg(count("*")).scalar().alias("landed_records"),
        processed_df.agg(count("*")).scalar().alias("processed_rows"),
    )


@contextmanager
def _parse_and_materialize(
    records: DataFrame, mapping: FieldMapping
) -> Iterator[tuple[DataFrame, StructType]]:
    """Yield the validated, flattened records, materialized for the block, and the schema inferred in the same pass."""
    schema_metrics = Observation()
    validated_df = with_reason(records).observe(
        schema_metrics, *schema_inference_aggregates()
    )
    with stored(
        flatten_validated_records(validated_df, mapping), "records"
    ) as parsed_df:
        yield parsed_df, schema_from_aggregates(**schema_metrics.get).schema


def _find_changed_days(digests: dict[str, str], receipts: dict[str, str]) -> list[str]:
    for day in sorted(receipts.keys() - digests.keys()):
        log.warning("%s has no raw files any more; its processed rows stay", day)
    return sorted(day for day, digest in digests.items() if receipts.get(day) != digest)


def _replace_outputs(
    parsed_df: DataFrame, processed_path: str, quarantine_path: str, days: list[str]
) -> None:
    """Overwrite ``days`` in the processed zone, then in quarantine, so a partially replaced day has no marker."""
    for output_df, path in zip(
        split_outputs(parsed_df), (processed_path, quarantine_path)
    ):
        zones.replace_days(output_df, path, days)


def _compute_day_digests(listing: DataFrame) -> dict[str, str]:
    """Return a digest of the file names, sizes and timestamps in each non-empty day partition."""
    digest = F.hex(bit_xor(xxhash64("object_key", "size_bytes", "landed_at")))
    return dict(listing.groupBy("day_folder").agg(digest).collect())


def _read_refresh_markers(spark: SparkSession, processed: str) -> dict[str, str]:
    zone_path = files.qualify_path(spark, processed)
    marker_paths = files.glob_paths(
        spark, f"{zone_path}/{DAY_PARTITION_GLOB}{_MARKER_PREFIX}*"
    )
    return dict(
        path.removeprefix(f"{zone_path}/").split(_MARKER_PREFIX)
        for path in marker_paths
    )


def _read_recorded_schema(
    spark: SparkSession, processed: str, receipts: dict[str, str]
) -> StructType:
    """Merge the raw schemas stored in the refresh markers, to restore a missing catalog entry."""
    marker_contents = (
        files.read_text_file(spark, f"{processed}/{day}{_MARKER_PREFIX}{digest}")
        for day, digest in receipts.items()
    )
    schemas = (
        StructType.fromJson(json.loads(schema_json)) for schema_json in marker_contents
    )
    return reduce(partial(evolve_schema, widen=True), schemas, StructType())
