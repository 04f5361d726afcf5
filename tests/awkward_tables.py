"""Small exchange tables full of edge cases. Everything here, the corrupted text too, is made up for the tests."""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from obslake.sources.tables import SCHEMAS, table_path
from tests.support import at

NAN, INF = math.nan, math.inf

TIMESTAMP_STRINGS = [
    None,
    "",
    "2026-01-06T23:59:59+00:00",
    "2026-01-06T23:59:59.000001+00:00",
    "2026-01-06T23:59:58.999999Z",
    "2026-01-07T05:29:59+05:30",
    "2026-01-06T15:59:59.0-08:00",
    "2026-01-07T22:59:59.12+23:00",
    "2026-01-06T23:29:59-00:30",
    "2026-03-08T02:30:00Z",
    "2026-11-01T04:00:00.5Z",
    "2025-12-31T23:59:59.999999+00:00",
    "1969-12-31T23:59:59.5Z",
    "2024-02-29T00:15:00Z",
    "2026-02-29T00:00:00Z",
    "2026-01-06T24:00:00Z",
    "2026-01-06T10:00:60Z",
    "2026-01-06T10:00:00.1234567Z",
    "2026-01-06T10:00:00.Z",
    "2026-01-06T10:00:00",
    "2026-01-06 10:00:00Z",
    "2026-01-06T10:00:00z",
    "2026-01-06T10:00:00+0100",
    "2026-01-06T10:00:00+01:60",
    "2026-01-06T10:00:00Z\n",
    " 2026-01-06T10:00:00Z",
    "２０２６-01-06T10:00:00Z",
    "\U0001f552 soon",
    "2026-01-06",
    "0000-00-00",
    "1767693600",
]

LOCATIONS = [
    *[(52.3 + 0.05 * i, 13.4 + 0.03 * (i % 3)) for i in range(6)],
    *[(-17.0, 179.95), (-17.05, -179.95), (-17.1, 180.0), (-17.1, -180.0)],
    *[(90.0, 0.0), (89.9, 120.0), (89.95, -60.0), (-89.7, 10.0)],
    *[(0.0, 0.0), (-0.0, -0.0), (0.1, 0.0), (-0.1, 0.0), (-10.0, -20.0)],
    *[(91.0, 0.0), (NAN, 5.0), (5.0, INF), (None, 5.0), (5.0, None)],
]

PAYLOAD_STRINGS = [
    "{}",
    "[]",
    "null",
    "true",
    " 12.5e1\r\n",
    '"warming up"',
    '{"current": {}}',
    '{"current": null, "latitude": 1}',
    '{"current": [{"temperature_2m": 1}], "longitude": -0.0}',
    '{"current": "{}"}',
    '{"Latitude": 1, "latitude": "2", "longitude": true, "Current": {"temperature_2m": 3}}',
    '{"latitude": 1E-4, "longitude": 0.30000000000000004, "current": {"temperature_2m": [1], "wind_speed_10m": {}}}',
    '{"l\\u0061titude": 7, "longitude": 8, "current": {"relative_humidity_2m": 55.0, "temperature_2m": "NaN"}}',
    '{"error": true, "reason": "too \\"many\\" requests \\u2603"}',
    '{"reason": 429, "big": 9223372036854775808, "whole": 3.0, "never": null, "a b": {"x`y": {}, "OBJECT<": 1}}',
    '{"big": 1, "whole": 3, "mixed": {"below": 1}, "flag": false, "list": [1, {"a": 2}]}',
    '{"mixed": 1, "flag": null, "list": [], "deep": {"er": {"and": {"deeper": {"still": 1}}}}}',
    '{"current": {"temperature_2m": 50, "wind_speed_10m": 2}, "current_units": {"temperature_2m": "\\u00b0F"}}',
    '{"current": {"temperature_2m": 5, "wind_speed_10m": 2}, "current_units": {"wind_speed_10m": "m/s"}}',
    '{"current": {"wind_speed_10m": 2}, "current_units": {"temperature_2m": 7, "wind_speed_10m": "mph"}}',
    '{"current": {"temperature_2m": 280}, "current_units": {"temperature_2m": "K", "wind_speed_10m": ""}}',
    '{"station": {"position": [13.4, 52.5, 34]}, "air": {"temp_c": -1.5, "rh_pct": "80"}, "wind": {"kmh": 4}}',
    '{"station": {"position": [13.4]}, "air": [], "wind": null}',
    '{"station": {"position": {"0": 1, "1": 2}}}',
    '{"hourly": {"time": ["2026-01-06T01:00", "2026-02-30T01:00", null, 5, "2026-01-06T24:00"], '
    '"temperature_2m": [1]}}',
    '{"hourly": {"time": ["2026-01-06T01:00", "2026-01-06T02:00:00"], "temperature_2m": ["1", null, 3]}}',
    '{"hourly": {"time": ["2026-01-06T01:00"], "temperature_2m": 4}}',
    '{"hourly": {"time": [], "temperature_2m": [1]}}',
    '{"hourly": {"time": "2026-01-06T01:00"}}',
    json.dumps('{"latitude": 3, "current": 7}'),
    json.dumps('{"latitude": 3} trailing'),
    json.dumps("[1]"),
    "",
    " ",
    "{} {}",
    "{},",
    "{}]",
    "1, 2",
    "\ufeff{}",
    '{"latitude": NaN}',
    '{"latitude": -Infinity}',
    '{"latitude": 01}',
    '{"latitude": 1,}',
    "{'latitude': 1}",
    '{"notice": "two\nlines"}',
    '{"latitude": 48.',
    "<html>\n<body>Try later</body></html>",
]

PARTITION_PATHS = [
    *["raw/year=2026/month=01/day=06/"] * 4,
    *["raw/year=2026/month=01/day=07/"] * 4,
    "raw/year=2025/month=13/day=00/nested/",
    "raw/year=2026/month=1/day=6/",
    "raw/manual upload/",
    "staging/year=2026/month=01/day=06/",
    "old/raw/year=2026/month=01/day=06/",
    "/",
    "",
]


def write_table(
    folder: Path, name: str, rows: list[tuple], part: str | None = None
) -> None:
    """Write an exchange table as one file, or add the file ``part`` to its folder."""
    declared = SCHEMAS[name]
    schema = to_arrow_schema(
        StructType.fromDDL(declared) if isinstance(declared, str) else declared
    )
    path = Path(table_path(str(folder), name))
    if part:
        path.mkdir(parents=True, exist_ok=True)
        path /= f"{part}.parquet"
    # A running stream must not see the file before it is complete.
    draft = path.with_name(f".{path.name}")
    pa.parquet.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        draft,
    )
    draft.replace(path)


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """The rows of every exchange table, shuffled."""
    rng = random.Random(seed)
    warehouse = _generate_warehouse_rows(rng)
    processed = _generate_processed_rows(rng, warehouse)
    tables = {
        "poll_targets": _generate_targets(),
        "api_responses": _add_duplicates(rng, _generate_responses(rng)),
        "raw_objects": _generate_objects(rng),
        "raw_records": _add_duplicates(rng, _generate_raw_records(rng, processed)),
        "processed_observations": _add_duplicates(rng, processed),
        "weather_observations": _add_duplicates(rng, warehouse),
        "dashboard_requests": _add_duplicates(rng, _generate_requests(rng, warehouse)),
        "observation_archive": warehouse[::7] * 2,
        "catalog_fields": [
            ("raw", "source", "string"),
            ("raw", "Source", "string"),
            ("raw", "day", "bigint"),
            ("raw", "ingested_at", "string"),
            ("raw", "payload", "struct"),
            ("raw", "payload.whole", "bigint"),
            ("raw", "payload.list", "array"),
            ("raw", "payload.mixed", "struct"),
            ("raw", "payload.mixed.below", "bigint"),
            ("raw", "payload.deep", "string"),
            ("raw", "payload.FLAG", "boolean"),
            ("raw", "orphan.child", "double"),
            ("processed", "Latitude", "double"),
            ("processed", "Longitude", "double"),
            ("processed", "longitude", "double"),
            ("processed", "day", "string"),
            ("processed", "humidity_pct", "bigint"),
            ("processed", "wind_kmh", "double"),
        ],
        "catalog_partitions": [
            ("raw", "2026", "01", "06"),
            ("raw", "2026", "1", "06"),
            ("raw", "2020", "01", "01"),
            ("staging", "2026", "01", "07"),
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 3)


def _generate_warehouse_rows(rng: random.Random) -> list[tuple]:
    steps = [
        0,
        1e-6,
        1,
        20,
        59,
        60,
        *[3600] * 8,
        5400,
        5400 + 1e-6,
        7200,
        3 * 3600,
        7 * 3600,
        8 * 3600,
        24 * 3600,
    ]
    rows = []
    for place in LOCATIONS:
        time, metrics = at(days=-12), (1.0, 55.0, 50.0)
        for index in range(220):
            time += timedelta(seconds=rng.choice(steps))
            if index % 40 == 0:
                time = time.replace(minute=0, second=0, microsecond=0)
            if rng.random() < 0.6:
                metrics = (
                    _sample_with_anomalies(
                        rng,
                        round(rng.gauss(0, 7), 1),
                        [None, NAN, -999.0, -90.0, 60.0, 60.1, -0.0],
                    ),
                    _sample_with_anomalies(
                        rng,
                        round(rng.uniform(20, 70), 1),
                        [None, INF, -1.0, 50.0, 400.0, 9999.0],
                    ),
                    _sample_with_anomalies(
                        rng, float(rng.randrange(101)), [None, NAN, 255.0, 100.0, 33.5]
                    ),
                )
            rows.append(
                (_sample_with_anomalies(rng, time, [None], 0.02), *place, *metrics)
            )
    steady = [
        (at(days=day, hours=5), 40.0, 40.0, 30.0 if day == 3 else day / 100, 1.0, 1.0)
        for day in range(15)
    ]
    constant = [(at(days=day, hours=6), 40.0, 40.0, 0.1, 1.0, 1.0) for day in range(15)]
    clock_changes = [
        (start + timedelta(minutes=30 * step), 47.5, -52.7, float(step), 60.0, 80.0)
        for start in (
            datetime(2026, 11, 1, 2, tzinfo=UTC),
            datetime(1969, 12, 31, 22, 0, 0, 1, tzinfo=UTC),
        )
        for step in range(9)
    ]
    return rows + steady + constant + clock_changes + [(None,) * 6]


def _generate_processed_rows(rng: random.Random, warehouse: list[tuple]) -> list[tuple]:
    zones = [
        UTC,
        UTC,
        timezone(timedelta(hours=-8)),
        timezone(timedelta(hours=5, minutes=45)),
    ]
    reloaded = [
        (
            time.astimezone(rng.choice(zones)).isoformat(),
            latitude,
            longitude,
            rng.choice([temperature, 2.5]),
            *rest,
        )
        for time, latitude, longitude, temperature, *rest in rng.choices(
            warehouse, k=300
        )
        + [warehouse[0]] * 3
        if time
    ]
    odd_times = [
        (
            text,
            *rng.choice(LOCATIONS),
            rng.choice([None, 1.0, NAN]),
            rng.choice([None, 2.0]),
            rng.choice([None, 4.0]),
        )
        for text in TIMESTAMP_STRINGS * 6
    ]
    return reloaded + odd_times + [(None,) * 6, (None, 70.0, 70.0, None, None, None)]


def _generate_raw_records(rng: random.Random, processed: list[tuple]) -> list[tuple]:
    unprocessed = [
        (text, *rng.choice([*LOCATIONS, (33.0, 33.0)]), 9.0, None, 1.0)
        for text in TIMESTAMP_STRINGS * 4
    ]
    rows = []
    for time, latitude, longitude, temperature, wind, humidity in (
        rng.choices(processed, k=300) + unprocessed
    ):
        whole = int(humidity) if humidity in range(256) else None
        payload = _sample_with_anomalies(
            rng,
            (
                latitude,
                longitude,
                _sample_with_anomalies(rng, (temperature, wind, whole), [None]),
            ),
            [None],
        )
        rows.append(
            (
                time,
                rng.choice(["feed-main", "", None]),
                payload,
                "2026",
                "01",
                rng.choice(["06", "07", "09"]),
            )
        )
    return rows + [(None, None, None, "2026", "01", "09")]


def _generate_weather_json(rng: random.Random) -> str:
    hour = rng.randrange(6)
    return json.dumps(
        {
            "latitude": rng.choice([10, 10.0, 10.25]),
            "longitude": 20.5,
            "current_units": {
                "temperature_2m": _sample_with_anomalies(rng, "°C", ["°F"])
            },
            "current": {
                "time": _sample_with_anomalies(
                    rng,
                    f"2026-01-06T{hour:02d}:{rng.choice(['00', '45'])}",
                    ["2026-01-06T25:00"],
                ),
                "temperature_2m": _sample_with_anomalies(
                    rng, rng.randrange(-20, 20) / 4, [-999, "3"]
                ),
            },
            "hourly": {
                "time": [f"2026-01-06T{step:02d}:00" for step in range(6)],
                "temperature_2m": [
                    _sample_with_anomalies(rng, rng.randrange(9), [None, 99])
                    for _ in range(rng.randrange(4, 8))
                ],
            },
        },
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
    )


def _generate_responses(rng: random.Random) -> list[tuple]:
    odd_bodies = [
        None,
        b'{"unit": "\xb0C"}',
        b'"\xed\xa0\x80"',
        *(text.encode() for text in PAYLOAD_STRINGS),
    ]
    rows = [(1, at(microseconds=-1), 200, 5, body) for body in odd_bodies]
    for _ in range(500):
        hour = rng.choice([0, 1, 2, 3, 5, 6, 7, 11, 12])
        outage = 0.75 if hour in (2, 3, 5, 12) else 0.15
        rows.append(
            (
                rng.choice([1] * 8 + [2, 3, 4, 5, 6, 7, 99]),
                at(
                    hours=hour,
                    seconds=rng.choice([0, 0, 0.5, 30, 59, 60, 61, 3599.999999]),
                ),
                _sample_with_anomalies(
                    rng, rng.choice([200, 299]), [None, 199, 300, 429, 503], outage
                ),
                _sample_with_anomalies(rng, rng.randrange(40), [None, 10_000, 10_001]),
                _sample_with_anomalies(
                    rng, _generate_weather_json(rng).encode(), odd_bodies
                ),
            )
        )
    return [(poll_id, *row) for poll_id, row in enumerate(rng.sample(rows, len(rows)))]


def _generate_objects(rng: random.Random) -> list[tuple]:
    stamps = [
        f'"ingested_at": {json.dumps(text)}, '
        for text in [*TIMESTAMP_STRINGS, 1767693600]
    ] + [""]
    sources = [
        '"source": "feed-main", ',
        '"source": "feed-alt", ',
        '"source": 5, ',
        '"year": 1, "Source": "x", ',
    ]
    bodies = [
        f'{{{stamps[2]}{source}"payload": {text}}}'
        for text in PAYLOAD_STRINGS
        for source in sources
    ]
    bodies += [
        f'{{{rng.choice(stamps[:2] + stamps[-2:])}"payload": {text}}}'
        for text in PAYLOAD_STRINGS * 2
    ]
    bodies += [
        f'{{{stamp}"payload": {_generate_weather_json(rng)}}}' for stamp in stamps * 3
    ]
    bodies += [
        *PAYLOAD_STRINGS,
        '{"ingested_at": "x", "Payload": {}}',
        '\ufeff{"ingested_at": "x", "payload": {}}',
    ]
    landings = [
        at(hours=23),
        at(days=1, minutes=15),
        at(days=1, minutes=15, microseconds=1),
        at(days=3),
    ]
    return [
        (
            f"{rng.choice(PARTITION_PATHS)}{index}{rng.choice(['.json', '.json.json', ''])}",
            rng.choice(landings),
            body,
        )
        for index, body in enumerate(_add_duplicates(rng, bodies))
    ]


def _generate_targets() -> list[tuple]:
    main = "https://feed.example/v1"
    mirror = "https://mirror.example/v1 "
    return [
        (1, "busy", main, 52.31005, 13.40995, ["b", "a", "b", None, "", "B"], True),
        (2, "tiny", main, 0.0001, -0.00004, ["a"], True),
        (3, "between two", mirror, 0.05, 0.0, [" a"], True),
        (4, None, None, 90.0, 180.0, ["a"], True),
        (5, "no url", "", -17.0, -179.99, ["a"], False),
        (6, "named unknown", "unknown", -0.00005, 179.99995, ["a"], None),
        (7, "off the globe", mirror, 90.1, 0.0, None, True),
        (8, "never polled", main, NAN, 0.0, ["a"], True),
        (9, "far from all", main, 30.0, 30.0, [None, ""], True),
        (10, "no list", main, 52.31005, 13.40995, None, False),
        (11, "no place", main, None, 1.0, [], True),
    ]


def _generate_requests(rng: random.Random, warehouse: list[tuple]) -> list[tuple]:
    delays = [
        timedelta(seconds=seconds)
        for seconds in (0, -1e-6, 1e-6, 0.999999, 45, 7200, 7201, -9e6, 9e6)
    ]
    return [
        (
            request_id,
            (time or at()) + rng.choice(delays),
            _sample_with_anomalies(rng, latitude, [1.25]),
            longitude,
        )
        for request_id, (time, latitude, longitude, *_) in enumerate(
            rng.choices(warehouse, k=500)
        )
    ]


def _sample_with_anomalies(
    rng: random.Random, usual, unusual: list, share: float = 0.1
):
    return rng.choice(unusual) if rng.random() < share else usual
