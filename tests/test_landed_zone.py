"""Test jobs against a realistic raw zone: one unmodified file per object, plus JSON Lines files from ingestion."""

from datetime import date
from pathlib import Path

import pytest

from obslake.plans import crawl, refresh, transform
from obslake.plans.ingest import land_responses
from obslake.queries import expand_sql_fragments
from obslake.sources import zones
from obslake.streaming.lake import transform_new_files
from tests.support import (
    assert_rows_equal,
    at,
    write_raw_file,
    record,
    collect_sorted_rows,
    run_sql,
    table,
)

# A synthetic API response containing a quoted number, returned by two polls.
POLL_RESPONSES = [
    (poll_id, 1, at(days=6), 200, 5, b'{"latitude": "55",\n "longitude": 55}')
    for poll_id in (1, 2)
]
EXPECTED_POLL_ROWS = [
    ("2026-01-12T00:00:00+00:00", None, 55.0, None, None, None, "2026", "01", "12")
] * 2


@pytest.fixture
def landed(realistic_tables):
    """Return a helper that selects columns from the date-partitioned objects matching a SQL condition."""

    def select(columns: str, condition: str = "true") -> list[tuple]:
        sql = f"SELECT {columns} FROM ${{landed_objects}} WHERE year <> '' AND {condition}"
        return collect_sorted_rows(run_sql(expand_sql_fragments(sql), realistic_tables))

    return select


@pytest.fixture
def root(spark, tmp_path, landed):
    for key, body in landed("object_key, body"):
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(body.encode())
    land_responses(table(spark, "api_responses", POLL_RESPONSES), str(tmp_path))
    return str(tmp_path)


def test_refresh_backfill_and_stream_produce_same_valid_and_rejected_rows(
    spark, root, landed, database
):
    valid_rows = (
        landed("${six_columns}, year, month, day", "reason IS NULL")
        + EXPECTED_POLL_ROWS
    )
    rejected_rows = landed("reason, body", "reason IS NOT NULL")
    days = {date(*map(int, parts)) for parts in landed("year, month, day")}

    refresh.refresh_lake(spark, root, database)
    refresh.backfill_zone(
        spark, f"{root}/raw", f"{root}/rebuilt", f"{root}/refused", days
    )
    stream_paths = (
        f"{root}/{name}" for name in ("raw", "streamed", "aside", "progress")
    )
    transform_new_files(spark, *stream_paths).awaitTermination()
    for processed_dir, quarantine_dir in (
        ("processed", "quarantine/raw"),
        ("rebuilt", "refused"),
        ("streamed", "aside"),
    ):
        assert_rows_equal(
            zones.scan_processed(spark, f"{root}/{processed_dir}", by_day=True),
            valid_rows,
        )
        assert_rows_equal(
            spark.read.parquet(f"{root}/{quarantine_dir}").select("reason", "body"),
            rejected_rows,
        )
    assert crawl.crawl_raw(spark, database, f"{root}/raw").skipped_records == len(
        rejected_rows
    )


def test_bulk_transform_appends_expected_rows_to_partitioned_table(
    spark, root, landed, database
):
    table_name = refresh.refresh_lake(
        spark, root, database, days=[date(2026, 1, 12)]
    ).table
    existing_rows = collect_sorted_rows(spark.table(table_name))
    transform.crawl_and_transform(spark, root, database, f"{root}/processed")
    parsed_rows = landed(
        "${six_columns}, year, month, day", "reason IS DISTINCT FROM 'malformed_json'"
    )
    assert_rows_equal(
        spark.table(table_name), existing_rows + parsed_rows + EXPECTED_POLL_ROWS
    )
    skipped_df = spark.read.parquet(
        *map(str, Path(root, "processed/_skipped").glob("*.parquet"))
    )
    assert_rows_equal(
        skipped_df.select("body"), landed("body", "reason = 'malformed_json'")
    )


def test_crawl_and_transform_avoids_indexing_single_record_files(
    spark, tmp_path, database
):
    num_polls = 300
    for poll_id in range(num_polls):
        write_raw_file(
            tmp_path / "raw", 6, f"{poll_id}.json", record(temperature=poll_id)
        )
    write_raw_file(
        tmp_path / "raw",
        6,
        "packed.jsonl",
        record(temperature=-1),
        record(temperature=-2),
    )
    files_discovered = getattr(
        spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics"
    ).METRIC_FILES_DISCOVERED()
    count_before = files_discovered.getCount()
    processed_df = transform.crawl_and_transform(
        spark, str(tmp_path), database, str(tmp_path / "processed")
    )
    assert_rows_equal(
        processed_df.select("temperature_c"),
        [(float(value),) for value in range(-2, num_polls)],
    )
    assert files_discovered.getCount() - count_before < num_polls


@pytest.mark.parametrize(
    "day_of_single", [6, 7], ids=["in_one_folder", "in_two_folders"]
)
def test_crawl_and_transform_avoids_indexing_many_small_jsonl_files(
    spark, tmp_path, database, day_of_single
):
    num_batches = 1_200
    for batch_id in range(num_batches):
        write_raw_file(
            tmp_path / "raw",
            6,
            f"{batch_id}.jsonl",
            record(temperature=batch_id),
            record(temperature=num_batches + batch_id),
        )
    write_raw_file(
        tmp_path / "raw", day_of_single, "single.json", record(temperature=-1)
    )
    files_discovered = getattr(
        spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics"
    ).METRIC_FILES_DISCOVERED()
    count_before = files_discovered.getCount()
    processed_df = transform.crawl_and_transform(
        spark, str(tmp_path), database, str(tmp_path / "processed")
    )
    assert_rows_equal(
        processed_df.select("temperature_c"),
        [(float(value),) for value in range(-1, 2 * num_batches)],
    )
    assert files_discovered.getCount() - count_before < num_batches
