"""Ingestion jobs that poll the feed and land its responses in the raw zone."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when, xxhash64

from obslake.functions.layout import object_key
from obslake.functions.times import iso_utc
from obslake.operators.responses import (
    deduplicate_polls,
    build_landed_envelopes,
    with_outcome,
    with_request_url,
)
from obslake.schema import DEFAULT_SOURCE
from obslake.sources.fetch import fetch_urls_lazily
from obslake.sources.scratch import materialize, stored
from obslake.sources.zones import write_raw_bodies


def land_responses(
    responses_df: DataFrame,
    root: str,
    prefix: str = "raw",
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Append an envelope for each successful poll under ``root/prefix``, and return the run's poll log.

    The log is written under ``root/poll_log`` and has one row per poll with its ``outcome``. Landed polls have
    ``ingested_at`` and ``object_key`` set; failed polls keep their ``body`` for debugging.
    """
    return _write_polls(deduplicate_polls(responses_df), root, prefix, source)


def poll_targets(targets_df: DataFrame, **fetch_options) -> DataFrame:
    """Poll every enabled target once. For a target that cannot be polled, ``error`` holds the reason."""
    return materialize(_build_poll_plan(targets_df, **fetch_options), "polls")


def ingest(
    targets_df: DataFrame,
    root: str,
    prefix: str = "raw",
    source: str = DEFAULT_SOURCE,
    **fetch_options,
) -> DataFrame:
    """Poll every enabled target, land the responses with their arrival timestamps, and return the poll log."""
    return _write_polls(
        _build_poll_plan(targets_df, **fetch_options), root, prefix, source
    )


def _build_poll_plan(targets_df: DataFrame, **fetch_options) -> DataFrame:
    requests_df = with_request_url(targets_df.filter("enabled")).select(
        "target_id", "problem", "url"
    )
    return fetch_urls_lazily(requests_df, **fetch_options).select(
        xxhash64("target_id", "polled_at").alias("poll_id"),
        "target_id",
        "polled_at",
        "status",
        "elapsed_ms",
        "body",
        coalesce("problem", "error").alias("error"),
    )


def _write_polls(polls_df: DataFrame, root: str, prefix: str, source: str) -> DataFrame:
    log_path = f"{root}/poll_log/run={uuid.uuid4().hex}"
    is_landed = col("outcome") == "landed"
    with stored(with_outcome(polls_df), "polls") as outcomes_df:
        write_raw_bodies(
            build_landed_envelopes(outcomes_df, source), f"{root}/{prefix}"
        )
        poll_log_df = outcomes_df.withColumns(
            {
                "body": when(~is_landed, col("body")),
                "ingested_at": when(is_landed, iso_utc("polled_at")),
            }
        ).withColumn("object_key", object_key("ingested_at", prefix))
        poll_log_df.write.parquet(log_path)
    return polls_df.sparkSession.read.schema(poll_log_df.schema).parquet(log_path)
