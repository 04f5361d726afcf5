"""Streaming jobs that load the raw zone, the processed zone and the warehouse."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from obslake.functions.documents import one_line
from obslake.functions.times import parse_instant
from obslake.operators.records import (
    flatten_validated_records,
    split_outputs,
    with_reason,
)
from obslake.operators.responses import (
    deduplicate_polls,
    build_landed_envelopes,
    with_outcome,
)
from obslake.plans.ingest import ingest
from obslake.plans.snapshot import Snapshot
from obslake.schema import (
    DEFAULT_SOURCE,
    OBSERVATION_COLUMNS,
    WEATHER_MAPPING,
    FieldMapping,
)
from obslake.sources import files, warehouse, zones
from obslake.sources.scratch import cached
from obslake.sources.tables import read_parquet
from obslake.sources.versioned import utc_hour
from obslake.streaming.batches import (
    BatchAttempt,
    first_sightings,
    for_each_batch,
    null_safe_join_condition,
)


def start_polling_stream(
    spark: SparkSession,
    load_targets: Callable[[], DataFrame],
    root: str,
    progress: str,
    every: str = "1 hour",
    **ingest_options,
) -> StreamingQuery:
    """Poll the enabled targets and land their responses on each trigger. Targets are reloaded every time.

    An interrupted batch is polled again after a restart, and its responses land with new timestamps.
    """
    trigger_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return for_each_batch(
        trigger_df,
        progress,
        lambda *_: ingest(load_targets(), root, **ingest_options),
        every,
    )


def land_response_stream(
    responses_df: DataFrame,
    root: str,
    progress: str,
    every: str | None = None,
    prefix: str = "raw",
    source: str = DEFAULT_SOURCE,
) -> StreamingQuery:
    """Land each good poll once under ``root/prefix``, and keep each failed one under ``root/failed_polls``."""
    spark = responses_df.sparkSession
    raw_path = f"{root}/{prefix}"
    failed_path = f"{root}/failed_polls"
    files.make_folders(spark, raw_path, failed_path)

    def land_batch(batch_df: DataFrame, attempt: BatchAttempt) -> None:
        polls_df = with_outcome(deduplicate_polls(batch_df))
        keys = ["poll_id", "polled_at"]
        with first_sightings(
            polls_df, progress, attempt.tag, keys, utc_hour("polled_at")
        ) as flagged_df:
            new_polls_df = flagged_df.filter("is_new").drop("is_new")
            lines_df = build_landed_envelopes(new_polls_df, source).withColumn(
                "body", one_line(col("body"))
            )
            zones.write_raw_bodies(
                attempt.unwritten(
                    lines_df, partial(zones.read_filled_files, spark, raw_path, None)
                ),
                raw_path,
            )
            zones.set_aside(
                attempt.unwritten_in(
                    new_polls_df.filter("outcome != 'landed'"), failed_path
                ),
                failed_path,
            )

    return for_each_batch(responses_df, progress, land_batch, every)


def transform_new_files(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    quarantine_path: str,
    progress: str,
    every: str | None = None,
    mapping: FieldMapping = WEATHER_MAPPING,
) -> StreamingQuery:
    """Transform each new raw file once, in any day partition, and append the output to the matching partition.

    An empty file triggers a batch but yields no rows, so each batch lists the zone for empty files not yet quarantined.
    """
    files.make_folders(spark, raw_path, output_path, quarantine_path)

    def transform_batch(batch_df: DataFrame, attempt: BatchAttempt) -> None:
        with cached(
            flatten_validated_records(with_reason(batch_df), mapping)
        ) as flattened_df:
            valid_df, rejected_df = split_outputs(flattened_df)
            rejected_df = attempt.unwritten_in(rejected_df, quarantine_path)
            rejected_df = rejected_df.unionByName(
                _find_unreported_empty_files(spark, raw_path, quarantine_path)
            )
            # Both outputs are much smaller than the input JSON, so rebalance them to avoid many small files.
            zones.write_partitioned(rejected_df, quarantine_path, gather=True)
            zones.write_partitioned(
                attempt.unwritten_in(valid_df, output_path), output_path, gather=True
            )

    return for_each_batch(
        zones.stream_raw_bodies(spark, raw_path, every is not None),
        progress,
        transform_batch,
        every,
    )


def load_new_observations(
    processed_df: DataFrame,
    table: str,
    quarantine_path: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming rows that are not already in the warehouse.

    Rows are deduplicated against the table itself, and each batch reads only the days it contains. Rows without
    a parseable timestamp are written to ``quarantine_path``.
    """
    spark = processed_df.sparkSession
    warehouse.create_warehouse(spark, table)

    def load_batch(batch_df: DataFrame, attempt: BatchAttempt) -> None:
        with cached(
            batch_df.withColumn("instant", parse_instant(col("ingested_at")))
        ) as parsed_df:
            invalid_df = parsed_df.filter("instant IS NULL").drop("instant")
            zones.set_aside(
                attempt.unwritten_in(invalid_df, quarantine_path), quarantine_path
            )
            valid_df = parsed_df.filter("instant IS NOT NULL").withColumn(
                "ingested_at", col("instant")
            )
            existing_df = warehouse.read_warehouse(
                batch_df.sparkSession, table, warehouse.distinct_utc_days(valid_df)
            )
            incoming_df = valid_df.select(*OBSERVATION_COLUMNS).distinct()
            new_df = incoming_df.join(
                existing_df,
                null_safe_join_condition(incoming_df, existing_df, OBSERVATION_COLUMNS),
                "left_anti",
            )
            warehouse.append_to_warehouse(new_df, table)
        spark.catalog.refreshTable(table)

    return for_each_batch(processed_df, progress, load_batch, every)


def maintain_latest_snapshot(
    observations_df: DataFrame,
    snapshot: Snapshot,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the latest observations after each batch. Late-arriving rows never replace newer ones."""
    snapshot.publish()
    return for_each_batch(
        observations_df, progress, lambda batch_df, _: snapshot.fold(batch_df), every
    )


def _find_unreported_empty_files(
    spark: SparkSession, raw_path: str, quarantine_path: str
) -> DataFrame:
    empty_files_df = zones.empty_file_records(
        zones.list_day_objects(spark, raw_path), raw_path
    )
    _, rejected_df = split_outputs(
        flatten_validated_records(with_reason(empty_files_df))
    )
    quarantined_df = read_parquet(spark, [quarantine_path], rejected_df.schema).filter(
        "body = ''"
    )
    return rejected_df.join(quarantined_df, "source_file", "left_anti")
