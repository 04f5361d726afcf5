"""Test column expressions against hand-computed values and Python reference implementations."""

import json
import math
import random
import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from obslake.functions import documents, geo, layout, polls, times
from obslake.schema import PROCESSED_SCHEMA
from obslake.sources.tables import create_small_dataframe
from tests.awkward_tables import PAYLOAD_STRINGS, TIMESTAMP_STRINGS
from tests.support import at, collect_sorted_rows

TIMESTAMPS = [
    datetime(2026, 6, 20, 11, tzinfo=UTC),
    datetime(2026, 6, 20, 11, 0, 0, 1, tzinfo=UTC),
    datetime(2026, 6, 20, 11, 0, 0, 120_000, tzinfo=UTC),
    datetime(2025, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
    # DST cases in the session time zone: a nonexistent wall-clock time and both occurrences of the repeated hour.
    datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
    datetime(2026, 11, 1, 4, tzinfo=UTC),
    datetime(2026, 11, 1, 5, tzinfo=UTC),
]


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a single-column expression on a list of values, preserving order."""

    def evaluate(func, values, data_type="string"):
        df = create_small_dataframe(
            spark, enumerate(values), f"position int, value {data_type}"
        )
        return [
            result
            for _, result in collect_sorted_rows(
                df.select("position", func(F.col("value")))
            )
        ]

    return evaluate


def test_iso_format_matches_python_and_round_trips(apply):
    iso_strings = [ts.isoformat() for ts in TIMESTAMPS]
    assert apply(times.iso_utc, [*TIMESTAMPS, None], "timestamp") == [
        *iso_strings,
        None,
    ]
    assert apply(times.parse_instant, iso_strings) == TIMESTAMPS


def test_date_and_hour_truncation_use_utc(apply):
    assert apply(times.utc_date, TIMESTAMPS, "timestamp") == [
        ts.date() for ts in TIMESTAMPS
    ]
    hours = apply(
        lambda col: times.hour_start(times.epoch_hour(col)), TIMESTAMPS, "timestamp"
    )
    assert hours == [ts.replace(minute=0, second=0, microsecond=0) for ts in TIMESTAMPS]


def test_timestamp_parsing_applies_utc_offsets(apply):
    inputs = [
        "2026-01-06T00:00:00Z",
        "2026-01-06T05:45:00+05:45",
        "2026-01-05T23:30:00-00:30",
        "2026-01-06T23:00:00+23:00",
    ]
    assert apply(times.parse_instant, inputs) == [at()] * len(inputs)


def test_incomplete_and_invalid_timestamps_parse_to_null(apply):
    inputs = [
        "",
        "2026-01-06",
        "2026-01-06T10:00:00",
        "2026-02-30T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "1767693600",
    ]
    assert apply(times.parse_instant, inputs) == [None] * len(inputs)


def generate_mutations(texts, alphabet, count=20_000):
    """Yield fuzzed samples of ``texts``, each with up to two characters inserted, replaced or deleted."""
    rng = random.Random(0)
    for text in rng.choices(texts, k=count):
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(["", *alphabet])
                + text[start + rng.randrange(2) :]
            )
        yield text


def parse_reference_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)",
        text,
        re.ASCII,
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def test_fuzzed_timestamp_parsing_matches_python(apply):
    inputs = list(
        generate_mutations(
            [text for text in TIMESTAMP_STRINGS if text], "0123456789+-:.TZ "
        )
    )
    assert dict(zip(inputs, apply(times.parse_instant, inputs))) == {
        text: parse_reference_timestamp(text) for text in inputs
    }


def test_seconds_between_floors_positive_and_negative_intervals(apply):
    end_times = [at(seconds=1.999999), at(microseconds=-1), at(seconds=-1)]
    assert apply(
        lambda col: times.seconds_between(lit(at()), col), end_times, "timestamp"
    ) == [1, -1, -1]


def test_next_run_time_is_strictly_after_input(apply):
    timestamps = [
        at(minutes=15, microseconds=-1),
        at(minutes=15),
        at(hours=23, minutes=30),
    ]
    next_runs = apply(lambda col: times.next_run_time(col, 15), timestamps, "timestamp")
    assert next_runs == [
        at(minutes=15),
        at(hours=1, minutes=15),
        at(days=1, minutes=15),
    ]


def test_object_keys_are_zero_padded_and_match_timestamp(apply):
    keys = apply(
        lambda col: layout.object_key(times.iso_utc(col), "staging"),
        [at(), TIMESTAMPS[3], None],
        "timestamp",
    )
    assert keys == [
        "staging/year=2026/month=01/day=06/2026-01-06T00:00:00+00:00.json",
        "staging/year=2025/month=12/day=31/2025-12-31T23:59:59.999999+00:00.json",
        None,
    ]
    assert layout.day_folder(date(2026, 1, 6)) == "year=2026/month=01/day=06"


def get_reference_json_type(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return json_types.get(type(value), "number")


def test_json_parsing_matches_strict_reference_parser(apply):
    inputs = [
        *PAYLOAD_STRINGS,
        *generate_mutations(
            PAYLOAD_STRINGS, "{}[],:\"'\\/ \t\n\x00\x0c\x7f\xa0019.eE+-un"
        ),
    ]
    json_types = apply(
        lambda col: documents.json_kind(documents.decode_json(col)), inputs
    )
    assert dict(zip(inputs, json_types)) == {
        text: get_reference_json_type(text) for text in inputs
    }


def test_json_numbers_parse_to_nearest_double(apply):
    rng = random.Random(1)
    inputs = [
        f"{rng.randrange(-999, 999)}.{rng.randrange(10 ** rng.randrange(1, 45))}"
        for _ in range(5_000)
    ]
    inputs += ["9007199254740993", "1" + "0" * 60, "4.9e-324", "1e999"]
    assert apply(
        lambda col: documents.get_number(documents.decode_json(col)), inputs
    ) == [*map(float, inputs)]


def test_large_json_document_is_fully_parsed(apply):
    text = json.dumps({"notice": "é" * 3_000_000, "last": 7})
    last_values = apply(
        lambda col: documents.get_number(documents.decode_json(col), "$.last"),
        [text, text[:-1]],
    )
    assert last_values == [7, None]


def test_single_line_json_preserves_value_and_validity(apply):
    for text, line in zip(PAYLOAD_STRINGS, apply(documents.one_line, PAYLOAD_STRINGS)):
        assert "\n" not in line and "\r" not in line
        assert get_reference_json_type(line) == get_reference_json_type(text)
        assert get_reference_json_type(text) is None or json.loads(line) == json.loads(
            text
        )


def test_json_field_types_are_not_coerced(apply):
    inputs = ['{"a": 55}', '{"a": "55"}', '{"a": true}', '{"a": [55]}', '{"A": 55}']

    def read_as(data_type):
        return apply(
            lambda col: documents.get_typed_value(
                documents.decode_json(col), "$.a", data_type
            ),
            inputs,
        )

    assert read_as("double") == [55.0, None, None, None, None]
    assert read_as("string") == [None, "55", None, None, None]
    assert read_as("boolean") == [None, None, True, None, None]
    with pytest.raises(ValueError):
        read_as("timestamp")


def test_json_serialization_preserves_all_fields_in_order(spark):
    row = ('say "when"', 0.1 + 0.2, 1e-7, None, math.nan, -math.inf)
    [(text,)] = collect_sorted_rows(
        create_small_dataframe(spark, [row], PROCESSED_SCHEMA).select(
            documents.to_json_document(PROCESSED_SCHEMA)
        )
    )
    assert list(json.loads(text).items()) == list(
        zip(PROCESSED_SCHEMA.names, (*row[:3], None, None, None))
    )


def test_request_url_formats_coordinates_to_four_decimal_places(apply):
    def build_url(latitude):
        return polls.build_request_url(lit("u"), latitude, lit(-180.0), lit(["a", "b"]))

    expected = ["0.0001", "0.0000", "-0.0001", "48.8567", "9.0000"]
    assert apply(build_url, [0.0001, -0.00004, -0.00005, 48.85665, 9.0], "double") == [
        f"u?latitude={latitude}&longitude=-180.0000&current=a,b"
        for latitude in expected
    ]


def test_distance_handles_antimeridian_and_pole(spark):
    coordinate_pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (89.5, 0.0, 89.5, 180.0),
    ]
    df = create_small_dataframe(
        spark, coordinate_pairs, "a double, b double, c double, d double"
    )
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    distances = [
        km
        for _, km in collect_sorted_rows(
            df.select("a", geo.distance_km("a", "b", "c", "d"))
        )
    ]
    assert distances == pytest.approx(
        [km_per_degree, 180 * km_per_degree, km_per_degree]
    )
