"""Test helpers for building small inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from obslake.sources.tables import SCHEMAS, create_small_dataframe, table_path

START = datetime(2026, 1, 6, tzinfo=UTC)


def at(**offset) -> datetime:
    """Return the timestamp at the given offset from :data:`START`."""
    return START + timedelta(**offset)


def table(spark, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named exchange table."""
    return create_small_dataframe(spark, rows, SCHEMAS[name])


def record(
    ingested_at: str = "2026-01-06T10:00:00+00:00", temperature=1.5, **payload_fields
) -> str:
    """Return a valid raw record as JSON, by default at location (10, 20) with wind speed 3 and humidity 40."""
    current = {
        "temperature_2m": temperature,
        "wind_speed_10m": 3.0,
        "relative_humidity_2m": 40,
    }
    payload = {
        "latitude": 10.0,
        "longitude": 20.0,
        "current": current,
        **payload_fields,
    }
    return json.dumps(
        {"ingested_at": ingested_at, "source": "feed-main", "payload": payload}
    )


def write_raw_file(zone: Path, day: int, name: str, *lines: str) -> None:
    """Write a file to the raw zone partition for the given day of January 2026."""
    partition_dir = zone / f"year=2026/month=01/day={day:02d}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / name).write_text("\n".join(lines), encoding="utf-8")


@contextmanager
def crash_in(owner, name: str, call: int = 1):
    """Simulate a job crash on the ``call``-th call to ``owner.name``, and assert that the block fails with it."""
    original, calls = getattr(owner, name), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(args)
        if len(calls) == call:
            raise RuntimeError("simulated crash")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, fail_on_nth_call), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return Spark's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(tables_dir, name))
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps normalized to UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_row_sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, counting duplicates. NaN equals NaN, and doubles may differ by ``tolerance``."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} rows, expected {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, sql: str, tables_dir: str, tolerance: float = 1e-9
) -> None:
    """Assert that the column names, types and rows match the result of running ``sql`` in DuckDB."""
    actual_table = actual.toArrow()
    expected_table = run_sql(sql, tables_dir)
    assert _get_schema_signature(actual_table) == _get_schema_signature(
        expected_table
    ), f"{_get_schema_signature(actual_table)} != {_get_schema_signature(expected_table)}"
    assert_rows_equal(actual_table, collect_sorted_rows(expected_table), tolerance)


def data_files(folder: Path | str) -> dict[str, bytes]:
    """Return the contents of every non-hidden file under ``folder``, keyed by relative path."""
    visible_paths = (
        path
        for path in Path(folder).rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )
    return {str(path.relative_to(folder)): path.read_bytes() for path in visible_paths}


def _get_schema_signature(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0]) for field in arrow_table.schema
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return a == b or abs(a - b) <= tolerance or (math.isnan(a) and math.isnan(b))
    return a == b


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    )
