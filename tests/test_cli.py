"""End-to-end CLI tests, from an empty directory to querying the latest observation."""

import json

import pytest

from obslake import cli
from tests.awkward_tables import write_table
from tests.support import at, data_files, record

PAYLOAD = json.dumps(json.loads(record())["payload"])


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Write sample input tables and return a function that runs a command, checks its exit code and returns stdout."""
    write_table(
        tmp_path,
        "api_responses",
        [(1, 1, at(), 200, 5, PAYLOAD.encode()), (2, 1, at(), 500, 5, None)],
    )
    write_table(
        tmp_path,
        "poll_targets",
        [(1, None, f"data:,{PAYLOAD}#", 1.0, 2.0, ["t"], True)],
    )
    write_table(tmp_path, "raw_objects", [("raw/a.json", at(), record())])

    def run_command(*args, code=0):
        assert cli.main([str(arg) for arg in args]) == code
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_empty_lake_to_latest_observation(run, tmp_path, database):
    lake = tmp_path / "lake"
    assert "table not ready" in run("latest", database, code=cli.EXIT_TABLE_NOT_READY)
    (lake / "raw").mkdir(parents=True)
    run("refresh", lake, database)
    assert json.loads(run("latest", database, code=cli.EXIT_NO_DATA)) == {
        "error": "no data yet"
    }

    assert "http_error" in run("land", tmp_path, lake)
    run("refresh", lake, database, "--days", "2026-01-06")
    assert json.loads(run("latest", database)) == {
        "ingested_at": "2026-01-06T00:00:00+00:00",
        "latitude": 10.0,
        "longitude": 20.0,
        "temperature_c": 1.5,
        "wind_speed_kmh": 3.0,
        "humidity_pct": 40.0,
    }
    latest_output = run("latest", database)
    run("latest", database, "--location", 10, 20, code=cli.EXIT_TABLE_NOT_READY)
    run("snapshot", lake, database)
    assert run("latest", database, "--location", 10, 20) == latest_output
    assert run("latest", f"{database}_2", "--crawl-first", lake) == latest_output
    run("latest", database, "--location", 0, 0, code=cli.EXIT_NO_DATA)
    assert "1.5" in run("preview", f"{database}_elsewhere", "--crawl-first", lake)
    assert "raw/year=2026/month=01/day=06" in run("inventory", lake)
    assert run("register", lake, "cli-test").split() == [
        "cli_test_lake.raw",
        "cli_test_lake.processed",
    ]


def test_individual_step_commands(spark, run, tmp_path, database):
    lake = tmp_path / "lake"
    raw_zone = tmp_path / "lake/raw"
    assert "landed" in run("poll", tmp_path, lake, "--tasks", "1", "--schemes", "data")
    run("land-stream", tmp_path, lake, lake / "landing")
    assert "payload.current.temperature_2m" in run("crawl", lake, database, "raw")
    source_args = ("--source-database", database, "--source-table", "raw")
    run(
        "transform",
        "--job-name",
        "nightly",
        *source_args,
        "--target-path",
        lake / "processed",
    )
    assert "temperature_c" in run("crawl", lake, database, "processed")
    assert "humidity_pct" in run("crawl-mixed", lake, database)
    run("crawl-transform", lake, database, lake / "all at once")
    run(
        "transform-stream",
        raw_zone,
        lake / "streamed",
        lake / "rejects",
        lake / "transforming",
    )
    run(
        "backfill", raw_zone, lake / "rebuilt", lake / "refused", "--days", "2026-01-06"
    )
    run("compact", raw_zone, lake / "packed", lake / "unreadable")
    assert [
        spark.read.parquet(str(lake / name)).count()
        for name in ("processed", "streamed", "rebuilt")
    ] == [2, 2, 1]
    assert len(data_files(lake / "packed")) == 2
    run("collect-objects", lake, lake / "tables")
    assert "raw/year=2026/month=01/day=06" in run(
        "query", lake / "tables", "list_zone_objects"
    )


def test_full_pipeline_warehouse_and_query_commands(spark, run, tmp_path, database):
    assert "2026-01-06T00:00:00+00:00" in run(
        "run-all", tmp_path, tmp_path / "lake", database
    )
    run("load", tmp_path, f"{database}.weather_observations", tmp_path / "rejects")
    assert spark.table(f"{database}.weather_observations").count() == 1
    processed_zone = tmp_path / "lake/processed"
    warehouse_table = f"{database}.weather_observations"
    run("merge", processed_zone, warehouse_table, tmp_path / "without_key")
    run(
        "load-stream",
        processed_zone,
        warehouse_table,
        tmp_path / "without_time",
        tmp_path / "loading",
    )
    assert json.loads(
        run(
            "archive",
            warehouse_table,
            f"{database}.archive",
            "--before",
            "2026-01-06T05:00Z",
        )
    ) == {"moved": 1}
    assert spark.table(warehouse_table).count() == 1
    run("query", tmp_path, "decode_response_bodies", "--output", tmp_path / "decoded")
    assert spark.read.parquet(str(tmp_path / "decoded")).count() == 2
