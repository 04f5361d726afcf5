"""Test record flattening, validation, repair and envelope handling."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, from_json

from obslake.operators import records, responses
from obslake.schema import (
    OBSERVATION_COLUMNS,
    RAW_SCHEMA,
    Field,
    load_feeds,
    raw_schema,
)
from obslake.sources.tables import create_small_dataframe
from tests.support import assert_rows_equal, at, record, collect_sorted_rows, table

TIMESTAMP = "2026-01-06T10:00:00+00:00"


def objects(spark, *bodies):
    return table(
        spark,
        "raw_objects",
        [(f"raw/{index}.json", at(), body) for index, body in enumerate(bodies)],
    )


def typed(raw_df, schema=RAW_SCHEMA):
    return raw_df.select(from_json("body", schema).alias("record")).select("record.*")


def test_typed_and_lenient_flatten_return_same_schema_and_rows(spark):
    raw_df = objects(
        spark, record(elevation=38), record(current={}), record(temperature="n/a")
    )
    expected = [
        (TIMESTAMP, 10.0, 20.0, 1.5, 3.0, 40.0),
        (TIMESTAMP, 10.0, 20.0, None, None, None),
        (TIMESTAMP, 10.0, 20.0, None, 3.0, 40.0),
    ]
    for flat_df in (records.flatten(typed(raw_df)), records.flatten_lenient(raw_df)):
        assert flat_df.dtypes == [
            (name, "string" if name == "ingested_at" else "double")
            for name in OBSERVATION_COLUMNS
        ]
        assert_rows_equal(flat_df, expected)


def test_rejection_reason_is_first_failed_check(spark):
    # The invalid records are synthetic.
    expected_reasons = {
        '{"ingested_at": "", "payload": {}}': None,
        record(temperature="warm"): None,
        record()[:-1]: "malformed_json",
        "[]": "malformed_json",
        "{}": "missing_payload",
        '{"payload": null}': "bad_payload",
        '{"ingested_at": 5, "payload": {"current": null}}': "missing_ingested_at",
        record(current=None): "bad_current",
    }
    validated_df = records.with_reason(objects(spark, *expected_reasons))
    assert (
        dict(collect_sorted_rows(validated_df.select("body", "reason")))
        == expected_reasons
    )
    assert [df.count() for df in records.split_invalid(validated_df)] == [2, 6]


def test_applies_multiple_repairs_to_one_record(spark):
    double_encoded = json.dumps({"payload": json.dumps({"latitude": 4, "current": 7})})
    repaired_df = records.repair_records(
        objects(spark, double_encoded, record(), '{"payload": 5}')
    )
    assert_rows_equal(
        repaired_df,
        [("raw/0.json", "time,payload,current", "0", 4.0, None, None, None, None)],
    )


def test_new_feed_requires_only_configuration(spark, tmp_path):
    fields = [
        {"name": "latitude", "path": "fixes[1].lat"},
        {"name": "hull", "path": "name", "type": "string"},
    ]
    (tmp_path / "feeds.json").write_text(json.dumps({"buoys": fields}))
    buoy_body = json.dumps(
        {
            "source": "buoys",
            "payload": {"name": "B7", "longitude": 1, "fixes": [{}, {"lat": -3}]},
        }
    )
    flat_df = records.flatten_by_source(
        objects(spark, buoy_body, record()), load_feeds(str(tmp_path / "feeds.json"))
    )
    assert_rows_equal(
        flat_df,
        [
            ("buoys", None, -3.0, None, None, None, None, "B7"),
            ("feed-main", TIMESTAMP, 10.0, 20.0, 1.5, 3.0, 40.0, None),
        ],
    )


def test_read_schema_is_derived_from_field_mapping(spark):
    mapping = [
        Field("east", "station.position[0]"),
        Field("up", "station.position[2]"),
        Field("ok", "ok", "boolean"),
    ]
    body = '{"payload": {"station": {"position": [7, 8]}, "ok": true}}'
    assert_rows_equal(
        records.flatten(typed(objects(spark, body), raw_schema(mapping)), mapping),
        [(None, 7.0, None, True)],
    )


def test_flatten_rejects_numeric_fields_read_as_strings(spark):
    crawler_schema = raw_schema([Field("latitude", "latitude", "string")])
    with pytest.raises(Exception, match="payload.latitude was read as text"):
        records.flatten(
            typed(objects(spark, record(latitude="55")), crawler_schema)
        ).collect()


def test_unwraps_envelopes_with_any_field_layout(spark):
    payloads = {
        '{"ingested_at":"t","source":"s","payload":{"b": 1.50, "a": 1e400}}': '{"b": 1.50, "a": 1e400}',
        '{"ingested_at":"t","source":"s","payload":"text","collector":{}}': '"text"',
        '{"payload": null, "ingested_at": "t", "source": "s"}': "null",
    }
    rows = [(body, "2026", "01", "06") for body in payloads]
    unwrapped_df = responses.unwrap_envelopes(
        create_small_dataframe(
            spark, rows, "body string, year string, month string, day string"
        )
    )
    assert_rows_equal(
        unwrapped_df,
        [("t", "s", payload, "2026", "01", "06") for payload in payloads.values()],
    )


def test_envelope_preserves_payload_and_adds_current_timestamp(spark):
    payload = '{"z": 55.0, "a": 1e400}'
    start_time = datetime.now(UTC)
    wrapped_df = responses.wrap_in_envelope(
        create_small_dataframe(spark, [(payload,)], "text string"),
        col("text"),
        source='the "feed"',
    )
    [(body, *partition_values)] = collect_sorted_rows(wrapped_df)
    envelope = json.loads(body)
    assert list(envelope) == ["ingested_at", "source", "payload"]
    assert payload in body and envelope["source"] == 'the "feed"'
    assert (
        start_time
        <= datetime.fromisoformat(envelope["ingested_at"])
        <= datetime.now(UTC)
    )
    assert envelope["ingested_at"].startswith("-".join(partition_values))
