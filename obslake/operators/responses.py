"""Build requests from poll targets, and convert responses into raw-zone envelopes."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    expr,
    json_object_keys,
    lit,
    nullif,
    regexp_extract,
    size,
    to_json,
    when,
)

from obslake.functions.documents import (
    decode_json,
    decode_utf8,
    json_kind,
    get_variant,
    get_string,
    get_typed_value,
)
from obslake.functions.geo import has_valid_coordinates
from obslake.functions.layout import extract_date_parts
from obslake.functions.polls import (
    is_http_success,
    build_request_url,
    clean_variables,
    is_timed_out,
)
from obslake.functions.times import iso_utc
from obslake.operators.records import with_parsed_json
from obslake.schema import DATE_PARTS, DEFAULT_SOURCE, WEATHER_MAPPING, FieldMapping

_ENVELOPE_PATTERN = (
    r'(?s)\A\{"ingested_at":"[^"\\]*","source":"[^"\\]*","payload":(.*)\}\z'
)


def with_request_url(targets: DataFrame) -> DataFrame:
    """Add each target's request ``url``, or a ``problem`` code if the target cannot be polled."""
    variables = clean_variables("variables")
    problem = (
        when(expr("base_url IS NULL OR base_url = ''"), "no_url")
        .when(~has_valid_coordinates(), "bad_coordinates")
        .when(variables.isNull() | (size(variables) == 0), "no_variables")
    )
    url = build_request_url(
        col("base_url"), col("latitude"), col("longitude"), variables
    )
    return targets.withColumn("problem", problem).withColumn(
        "url", when(col("problem").isNull(), url)
    )


def deduplicate_polls(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``poll_id``. Duplicates are redeliveries, so it does not matter which row is kept."""
    return responses.dropDuplicates(["poll_id"])


def decode_responses(
    responses: DataFrame, mapping: FieldMapping = WEATHER_MAPPING
) -> DataFrame:
    """Replace each response's ``body`` with ``json_kind``, the mapped fields and ``error_reason``."""
    return with_parsed_json(responses, decode_utf8(col("body"))).select(
        *(name for name in responses.columns if name != "body"),
        coalesce(json_kind(col("document")), lit("invalid")).alias("json_kind"),
        *(
            get_typed_value("document", f"$.{field.path}", field.type).alias(field.name)
            for field in mapping
        ),
        get_string("document", "$.reason").alias("error_reason"),
    )


def with_outcome(polls: DataFrame) -> DataFrame:
    """Add ``outcome``: ``timeout``, ``http_error``, ``bad_body``, or ``landed`` for any valid JSON received in time."""
    outcome = (
        when(is_timed_out(), "timeout")
        .when(~is_http_success(), "http_error")
        .when(decode_json(decode_utf8(col("body"))).isNull(), "bad_body")
        .otherwise("landed")
    )
    return polls.withColumn("outcome", outcome)


def wrap_in_envelope(
    df: DataFrame,
    payload: Column,
    source: str = DEFAULT_SOURCE,
    at: Column | None = None,
) -> DataFrame:
    """Wrap the JSON text ``payload`` with its timestamp and source, returning ``body`` and the date partition columns.

    The payload is embedded verbatim. ``ingested_at`` and the partition are derived from the same timestamp (``at``,
    or the current time by default), so they are consistent even at midnight.
    """
    ingested_at = iso_utc(current_timestamp() if at is None else at)
    body = concat(
        lit('{"ingested_at":"'),
        "ingested_at",
        lit(f'","source":{json.dumps(source)},"payload":'),
        "payload",
        lit("}"),
    )
    return (
        df.select(ingested_at.alias("ingested_at"), payload.alias("payload"))
        .withColumns({"body": body, **extract_date_parts("ingested_at")})
        .select("body", *DATE_PARTS)
    )


def build_landed_envelopes(polls: DataFrame, source: str) -> DataFrame:
    """Build envelopes for polls whose outcome is ``landed``, using ``polled_at`` as the timestamp."""
    landed_df = polls.filter("outcome = 'landed'")
    return wrap_in_envelope(
        landed_df, col("body").cast("string"), source, at=col("polled_at")
    )


def unwrap_envelopes(records: DataFrame) -> DataFrame:
    """Extract ``ingested_at``, ``source`` and the full ``payload`` as JSON text, keeping the date partition columns.

    Payloads written by :func:`wrap_in_envelope` are returned verbatim. Those from other collectors are re-serialized.
    """
    verbatim_payload = nullif(regexp_extract("body", _ENVELOPE_PATTERN, 1), lit(""))
    payload_is_last = size(json_object_keys("body")) == 3
    payload = coalesce(
        when(payload_is_last, verbatim_payload),
        to_json(get_variant("document", "$.payload")),
    )
    return with_parsed_json(records).select(
        get_string("document", "$.ingested_at").alias("ingested_at"),
        get_string("document", "$.source").alias("source"),
        payload.alias("payload"),
        *DATE_PARTS,
    )
