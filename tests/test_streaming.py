"""Test streaming jobs with out-of-order input, restarts between batches, and mid-batch failures."""

import json
import os
import time

import pytest

from obslake.operators.records import flatten
from obslake.operators.responses import unwrap_envelopes
from obslake.plans.snapshot import OVERALL, Snapshot
from obslake.queries import load_sql
from obslake.queries.streams import ingest_responses_stream
from obslake.sources import files, warehouse, zones
from obslake.sources.catalog import create_database
from obslake.sources.tables import read_table, stream_table
from obslake.streaming import batches, health, lake, weather
from tests.awkward_tables import generate_edge_case_rows, write_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    crash_in,
    data_files,
    write_raw_file,
    record,
    collect_sorted_rows,
    run_sql,
    table,
)

BEFORE_PUBLISHING = (files, "write_note")
BEFORE_RECORDING_KEYS = (batches, "in_parts")
BEFORE_QUARANTINING = (zones, "set_aside")


@pytest.fixture
def feed(spark, tmp_path):
    """Feed an edge-case table in batches to the job started by ``start_query(stream_df, progress_dir)``.

    The first batch runs normally. One batch follows for each crash point, and the job is restarted after each
    crash. The last batch is fully processed and then replayed, simulating a failure just before Spark commits it.
    """

    def feed_batches(table_name, start_query, *crash_points):
        rows = generate_edge_case_rows()[table_name]
        num_batches = len(crash_points) + 2
        progress_dir = tmp_path / "progress"

        def run_query():
            start_query(
                stream_table(spark, str(tmp_path), table_name), str(progress_dir)
            ).awaitTermination()

        for batch_index, crash_point in enumerate([None, *crash_points, None]):
            write_table(
                tmp_path,
                table_name,
                rows[batch_index::num_batches],
                part=str(batch_index),
            )
            if crash_point:
                with crash_in(*crash_point):
                    run_query()
            run_query()
        for commit_file in (progress_dir / "checkpoint/commits").glob(
            f"*{num_batches - 1}*"
        ):
            commit_file.unlink()
        run_query()

    return feed_batches


def assert_landed_once(envelopes_df, tables_dir):
    def normalize_rows(rows):
        return sorted(
            (
                ingested_at,
                json.dumps(json.loads(payload, parse_int=float), sort_keys=True),
            )
            for ingested_at, payload in rows
        )

    expected_sql = load_sql("partial/landed_payloads")
    assert normalize_rows(
        collect_sorted_rows(envelopes_df.select("ingested_at", "payload"))
    ) == normalize_rows(collect_sorted_rows(run_sql(expected_sql, tables_dir)))
    assert envelopes_df.filter("source != 'feed-main'").isEmpty()
    assert envelopes_df.filter(
        "left(ingested_at, 10) != concat_ws('-', year, month, day)"
    ).isEmpty()


def test_ingests_full_responses_table(spark, tables):
    assert_landed_once(ingest_responses_stream(spark, tables), tables)


def test_each_poll_is_ingested_or_recorded_as_failed_exactly_once(
    spark, tmp_path, feed, awkward_tables
):
    lake_root = str(tmp_path / "lake")
    crash_points = (
        (zones, "write_raw_bodies"),
        BEFORE_QUARANTINING,
        BEFORE_RECORDING_KEYS,
    )
    feed(
        "api_responses",
        lambda stream_df, progress_dir: lake.land_response_stream(
            stream_df, lake_root, progress_dir
        ),
        *crash_points,
    )
    landed_df = zones.read_raw_bodies(spark, f"{lake_root}/raw")
    assert_landed_once(unwrap_envelopes(landed_df), awkward_tables)
    poll_ids = {row[0] for row in generate_edge_case_rows()["api_responses"]}
    assert landed_df.count() + spark.read.parquet(
        f"{lake_root}/failed_polls"
    ).count() == len(poll_ids)


def test_each_raw_file_is_transformed_exactly_once(spark, tmp_path):
    raw_dir, output_dir, rejects_dir, progress_dir = (
        str(tmp_path / name) for name in ("raw", "out", "rejects", "progress")
    )

    def run_transform():
        lake.transform_new_files(
            spark, raw_dir, output_dir, rejects_dir, progress_dir
        ).awaitTermination()
        return zones.scan_processed(spark, output_dir, by_day=True).select(
            "ingested_at", "month", "day"
        )

    assert_rows_equal(run_transform(), [])
    write_raw_file(
        tmp_path / "raw", 7, "2026-01-07T10:00:00+00:00.json", record("first")
    )
    assert_rows_equal(run_transform(), [("first", "01", "07")])
    write_raw_file(tmp_path / "raw", 2, "late.jsonl", record("late"), "[]")
    write_raw_file(tmp_path / "raw", 8, "next.json", record("next"))
    with crash_in(zones, "write_partitioned", call=2):
        run_transform()
    run_transform()
    # Simulate a crash that leaves the batch partially written and uncommitted.
    for path in [
        *(tmp_path / "out").rglob("day=08/*"),
        *(tmp_path / "progress/checkpoint/commits").glob("*1*"),
    ]:
        path.unlink()
    write_raw_file(tmp_path / "raw", 9, "failed upload.json")
    for _ in range(2):
        assert_rows_equal(
            run_transform(),
            [("first", "01", "07"), ("late", "01", "02"), ("next", "01", "08")],
        )
    rejects_df = spark.read.parquet(rejects_dir).select("reason", "body")
    assert_rows_equal(rejects_df, [("malformed_json", "[]"), ("malformed_json", "")])


def test_running_transform_discovers_new_partitions_and_backdated_files(
    spark, tmp_path
):
    raw_dir, output_dir, rejects_dir, progress_dir = (
        str(tmp_path / name) for name in ("raw", "out", "rejects", "progress")
    )
    write_raw_file(tmp_path / "raw", 7, "first.json", record())
    query = lake.transform_new_files(
        spark, raw_dir, output_dir, rejects_dir, progress_dir, every="1 second"
    )
    try:
        query.processAllAvailable()
        for minute in range(40):
            write_raw_file(
                tmp_path / "upload",
                2,
                f"2026-01-02T10:{minute:02d}:00+00:00.json",
                *record().split(" "),
            )
        for path in (tmp_path / "upload").rglob("*.json"):
            os.utime(path, (1e9, 1e9))
        (tmp_path / "upload/year=2026/month=01/day=02").rename(
            tmp_path / "raw/year=2026/month=01/day=02"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        zones.scan_processed(spark, output_dir, by_day=True).groupBy("day").count(),
        [("02", 40), ("07", 1)],
    )


def test_warehouse_loads_each_row_exactly_once(
    spark, tmp_path, feed, awkward_tables, database
):
    table_name = f"{database}.weather_observations"
    quarantine_dir = str(tmp_path / "aside")
    crash_points = (BEFORE_QUARANTINING, (warehouse, "append_to_warehouse"))
    feed(
        "processed_observations",
        lambda stream_df, progress_dir: lake.load_new_observations(
            stream_df, table_name, quarantine_dir, progress_dir
        ),
        *crash_points,
    )
    assert_matches_sql(
        warehouse.read_warehouse(spark, table_name),
        load_sql("stream_dedupe_to_warehouse"),
        awkward_tables,
    )
    missing_timestamp_sql = load_sql("partial/rows_without_time")
    assert_matches_sql(
        spark.read.parquet(quarantine_dir), missing_timestamp_sql, awkward_tables
    )


def test_load_preserves_existing_unpartitioned_warehouse_table(spark, tmp_path):
    create_database(spark, "with_history", str(tmp_path / "my warehouse"))
    table_name = "with_history.weather_observations"
    warehouse.create_warehouse(spark, table_name, by_day=False)
    measurements = (1.0, 2.0, None, None, None)
    warehouse.append_to_warehouse(
        table(spark, "weather_observations", [(at(), *measurements)]), table_name
    )
    write_table(
        tmp_path,
        "processed_observations",
        [(at(hours=hour).isoformat(), *measurements) for hour in (0, 1)],
    )
    stream_df = stream_table(spark, str(tmp_path), "processed_observations")
    lake.load_new_observations(
        stream_df, table_name, str(tmp_path / "aside"), str(tmp_path / "progress")
    ).awaitTermination()
    assert_rows_equal(
        spark.table(table_name), [(at(), *measurements), (at(hours=1), *measurements)]
    )


def test_latest_observation_matches_reference_sql(
    spark, tmp_path, feed, awkward_tables
):
    snapshot = Snapshot(spark, str(tmp_path / "latest"))

    def start_query(stream_df, progress_dir):
        return lake.maintain_latest_snapshot(stream_df, snapshot, progress_dir)

    feed("processed_observations", start_query, BEFORE_PUBLISHING)
    assert_matches_sql(
        snapshot.read(OVERALL), load_sql("stream_latest_observation"), awkward_tables
    )


def test_hourly_aggregates_match_reference_sql(
    spark, tmp_path, feed, awkward_tables, small_partitions
):
    output_dir = str(tmp_path / "hourly")

    def start_query(stream_df, progress_dir):
        return weather.maintain_hourly(stream_df, output_dir, progress_dir)

    feed("weather_observations", start_query, BEFORE_PUBLISHING, BEFORE_RECORDING_KEYS)
    assert_matches_sql(
        weather.read_hourly(spark, output_dir),
        load_sql("stream_hourly_aggregates"),
        awkward_tables,
    )


def test_wind_alerts_match_reference_sql(spark, tmp_path, feed, awkward_tables):
    output_dir = str(tmp_path / "alerts")

    def start_query(stream_df, progress_dir):
        return weather.maintain_wind_alerts(stream_df, output_dir, progress_dir)

    feed("weather_observations", start_query, BEFORE_PUBLISHING, BEFORE_RECORDING_KEYS)
    assert_matches_sql(
        weather.read_wind_alerts(spark, output_dir),
        load_sql("stream_wind_alerts"),
        awkward_tables,
    )


@pytest.mark.parametrize(
    ("maintain", "part"),
    [
        (weather.maintain_hourly, "2026-01-07T12"),
        (weather.maintain_wind_alerts, "2026-01-07"),
    ],
)
def test_late_row_rewrites_one_partition_and_file_count_stays_bounded(
    spark, tmp_path, maintain, part
):
    def write_observations(batch_name, *timestamps):
        write_table(
            tmp_path,
            "weather_observations",
            [(timestamp, 1.0, 2.0, 3.0, 70.0, 5.0) for timestamp in timestamps],
            part=batch_name,
        )

    write_observations("history", *(at(hours=6 * step) for step in range(20)))
    output_dir, file_counts = tmp_path / "table", []
    observations_df = stream_table(spark, str(tmp_path), "weather_observations")
    query = maintain(
        observations_df, str(output_dir), str(tmp_path / "progress"), every="0 seconds"
    )
    try:
        query.processAllAvailable()
        for minute in range(1, 6):
            files_before = data_files(output_dir / "data")
            write_observations(f"late-{minute}", at(days=1, hours=12, minutes=minute))
            query.processAllAvailable()
            assert {
                path.split("/")[1]
                for path in data_files(output_dir / "data").keys() - files_before
            } == {f"part={part}"}
            file_counts.append(len(data_files(output_dir)))
    finally:
        query.stop()
    assert len(set(file_counts[2:])) == 1


def test_failure_rates_match_reference_sql(spark, tmp_path, feed, awkward_tables):
    output_dir = str(tmp_path / "rates")
    targets_df = read_table(spark, awkward_tables, "poll_targets")

    def start_query(stream_df, progress_dir):
        return health.maintain_failure_rates(
            stream_df, lambda: targets_df, output_dir, progress_dir
        )

    feed("api_responses", start_query, BEFORE_RECORDING_KEYS)
    rates_df = health.read_failure_rates(spark, output_dir)
    assert_matches_sql(
        rates_df, load_sql("stream_endpoint_failure_rate"), awkward_tables
    )


def test_arrival_lags_match_reference_sql(spark, tmp_path, feed, awkward_tables):
    output_dir = str(tmp_path / "lags")

    def start_query(stream_df, progress_dir):
        return health.maintain_arrival_lags(stream_df, output_dir, progress_dir)

    feed("raw_objects", start_query, BEFORE_PUBLISHING)
    assert_matches_sql(
        health.read_arrival_lags(spark, output_dir),
        load_sql("stream_late_arrivals"),
        awkward_tables,
    )


def test_scheduled_polling_ingests_a_response_on_each_trigger(spark, tmp_path):
    targets_df = table(
        spark, "poll_targets", [(1, None, "data:,{}#", 1.0, 2.0, ["t"], True)]
    )
    lake_root = str(tmp_path)
    progress_dir = str(tmp_path / "progress")
    query = lake.start_polling_stream(
        spark,
        lambda: targets_df,
        lake_root,
        progress_dir,
        "1 second",
        schemes=["data"],
        tasks=1,
    )
    deadline = time.monotonic() + 120
    try:
        while len(query.recentProgress) < 2 and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert (
        zones.read_raw(spark, str(tmp_path / "raw"))
        .select("ingested_at")
        .distinct()
        .count()
        >= 2
    )
