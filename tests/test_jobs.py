"""Test batch job outputs, including reruns and crash recovery. Malformed records are synthetic."""

import json
from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from obslake.errors import LakeError, RowCountMismatch, TableNotReady
from obslake.operators.records import filter_partitioned_objects
from obslake.plans import crawl, load, maintain, quarantine, refresh, serve, transform
from obslake.plans.archive import archive_before
from obslake.plans.snapshot import PER_LOCATION, Snapshot, upsert_latest
from obslake.schema import PROCESSED_SCHEMA
from obslake.sources import catalog, files, warehouse, zones
from obslake.sources.warehouse import read_warehouse
from tests.support import (
    assert_rows_equal,
    at,
    crash_in,
    data_files,
    write_raw_file,
    get_physical_plan,
    record,
    collect_sorted_rows,
    table,
)


def processed(spark, *rows):
    """Build a DataFrame of processed observations at (10, 20) from (timestamp string, temperature) pairs."""
    return table(
        spark,
        "processed_observations",
        [
            (ingested_at, 10.0, 20.0, temperature, None, 4.0)
            for ingested_at, temperature in rows
        ],
    )


def raw_records(spark, *rows):
    """Build a DataFrame of raw records from (timestamp string, January 2026 day partition) pairs."""
    payload = (10.0, 20.0, (1.5, 3.0, 40))
    return table(
        spark,
        "raw_records",
        [
            (ingested_at, "feed-main", payload, "2026", "01", day)
            for ingested_at, day in rows
        ],
    )


def objects(spark, *bodies):
    keys = (
        f"raw/year=2026/month=01/day=06/{index}.json" for index in range(len(bodies))
    )
    return table(
        spark, "raw_objects", [(key, at(), body) for key, body in zip(keys, bodies)]
    )


def test_bulk_transform_appends_and_requires_source_table(spark, tmp_path, database):
    output_path = tmp_path / "processed"
    with pytest.raises(TableNotReady):
        transform.transform_table(spark, "job", database, "raw", str(output_path))
    assert not output_path.exists()

    write_raw_file(tmp_path / "raw", 6, "a.json", record("six"))
    crawl.crawl_raw(spark, database, str(tmp_path / "raw"))
    transform.transform_table(spark, "job", database, "raw", str(output_path))
    first_run_files = data_files(output_path)
    transform.transform_table(spark, "job", database, "raw", str(output_path))
    assert first_run_files.items() < data_files(output_path).items()
    assert_rows_equal(
        zones.scan_processed(spark, str(output_path)),
        [("six", 10.0, 20.0, 1.5, 3.0, 40.0)] * 2,
    )


def test_bulk_transform_handles_fields_missing_from_source_schema(
    spark, tmp_path, database
):
    write_raw_file(tmp_path / "raw", 6, "a.json", record("six", current={}))
    crawl.crawl_raw(spark, database, str(tmp_path / "raw"))
    transform.transform_table(
        spark, "job", database, "raw", str(tmp_path / "processed")
    )
    assert_rows_equal(
        zones.scan_processed(spark, str(tmp_path / "processed")),
        [("six", 10.0, 20.0, None, None, None)],
    )


def test_backfill_overwrites_only_selected_partitions_with_source_records(
    spark, tmp_path
):
    transform.write_daily_partitions(
        raw_records(spark, ("old", "05"), ("old", "06"), ("old", "07")), str(tmp_path)
    )
    other_partition_files = {
        path: content
        for path, content in data_files(tmp_path).items()
        if "day=06" not in path
    }
    for _ in range(2):
        raw_df = raw_records(spark, ("new", "05"), ("new", "06"))
        transform.backfill_days(
            raw_df, str(tmp_path), [date(2026, 1, 6), date(2026, 1, 7)]
        )
    assert other_partition_files.items() < data_files(tmp_path).items()
    processed_df = zones.scan_processed(spark, str(tmp_path), by_day=True)
    assert_rows_equal(
        processed_df.select("ingested_at", "day"),
        [("old", "05"), ("new", "06"), ("old", "07")],
    )


def test_restaging_preserves_payloads_and_is_idempotent(spark, tmp_path):
    transform.restage_raw(
        raw_records(spark, ("2026-01-06T22:00:00-08:00", "06"), ("soon", "06")),
        str(tmp_path),
    )
    transform.restage_raw(
        zones.read_raw(spark, str(tmp_path / "staging")), str(tmp_path), "again"
    )
    for prefix in ("staging", "again"):
        staged_df = zones.read_raw(spark, str(tmp_path / prefix))
        staged_df = staged_df.select(
            "ingested_at", "source", "payload.current.*", "day"
        )
        assert_rows_equal(
            staged_df,
            [("2026-01-07T06:00:00+00:00", "feed-main", 1.5, 3.0, 40.0, "07")],
        )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine/staging")).select("ingested_at"),
        [("soon",)],
    )


def test_refresh_aborts_on_failure_and_recovers_on_next_run(spark, tmp_path, database):
    write_raw_file(
        tmp_path / "raw", 6, "a.jsonl", record("six"), record("six"), "{cut off"
    )
    with crash_in(zones, "write_partitioned", call=2):
        refresh.refresh_lake(spark, str(tmp_path), database)
    assert not spark.catalog.tableExists(f"{database}.processed")

    table_name = refresh.refresh_lake(spark, str(tmp_path), database).table
    assert_rows_equal(
        spark.table(table_name).select("ingested_at", "month", "day"),
        [("six", "01", "06")] * 2,
    )
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine/raw"))
    rejected_df = rejected_df.selectExpr("right(source_file, 7)", "reason", "body")
    assert_rows_equal(rejected_df, [("a.jsonl", "malformed_json", "{cut off")])


def test_refresh_overwrites_processed_and_quarantine_partitions_even_with_empty_output(
    spark, tmp_path, database
):
    for body, expected_counts in (
        (record(), (1, 0)),
        ("{cut off", (0, 1)),
        (record(), (1, 0)),
        ("", (0, 1)),
    ):
        write_raw_file(tmp_path / "raw", 6, "a.json", body)
        summary_df = refresh.summarize_refresh(
            spark, str(tmp_path), refresh.refresh_lake(spark, str(tmp_path), database)
        )
        assert_rows_equal(
            summary_df.select("processed_rows", "quarantined"), [expected_counts]
        )


def test_refresh_detects_and_reads_only_changed_partitions(spark, tmp_path, database):
    write_raw_file(tmp_path / "raw", 6, "a.json", record("six", elevation=38))
    write_raw_file(tmp_path / "raw", 7, "b.json", record("seven"))
    assert len(refresh.refresh_lake(spark, str(tmp_path), database).days) == 2
    unchanged_files = data_files(tmp_path / "processed/year=2026/month=01/day=06")
    write_raw_file(tmp_path / "raw", 7, "late.json", record("late"))
    with crash_in(refresh, "crawl_processed"):
        refresh.refresh_lake(spark, str(tmp_path), database)

    # Use a new database to simulate a catalog that has lost its table definitions.
    with mock.patch.object(
        refresh, "with_reason", wraps=refresh.with_reason
    ) as with_reason_spy:
        result = refresh.refresh_lake(spark, str(tmp_path), f"{database}_anew")
    [((records_df,), _)] = with_reason_spy.call_args_list
    assert result.days == ["year=2026/month=01/day=07"] and all(
        "day=07" in path for path in records_df.inputFiles()
    )
    assert (
        data_files(tmp_path / "processed/year=2026/month=01/day=06") == unchanged_files
    )
    assert_rows_equal(
        spark.table(result.table).select("ingested_at"),
        [("six",), ("seven",), ("late",)],
    )
    assert_rows_equal(
        spark.table(f"{database}_anew.raw").select("payload.elevation"),
        [(38,), (None,), (None,)],
    )
    assert refresh.refresh_lake(spark, str(tmp_path), database).days == []


def test_refresh_loads_late_arriving_files_only_for_selected_days(
    spark, tmp_path, database
):
    multiline_json = json.dumps(json.loads(record("six")), indent=2)
    write_raw_file(
        tmp_path / "raw", 6, "2026-01-06T10:00:00+00:00.json", multiline_json
    )
    write_raw_file(tmp_path / "raw", 7, "b.json", record("seven"))
    refresh.refresh_lake(spark, str(tmp_path), database)
    for day in (6, 7, 8):
        write_raw_file(tmp_path / "raw", day, "late.json", record("late"))
    days = [date(2026, 1, 6), date(2026, 1, 8), date(2026, 1, 9)]
    table_name = refresh.refresh_lake(spark, str(tmp_path), database, days).table
    expected = [("six", "06"), ("late", "06"), ("seven", "07"), ("late", "08")]
    assert_rows_equal(spark.table(table_name).select("ingested_at", "day"), expected)
    refresh.refresh_lake(spark, str(tmp_path), database, days=[])
    assert_rows_equal(spark.table(table_name).select("ingested_at", "day"), expected)


def test_quarantine_and_replay_do_not_lose_or_duplicate_records(spark, tmp_path):
    valid = f" {record()}\n"
    repairable = record("late", current=7)
    unrepairable = "{cut\noff"
    rejected_df = quarantine.quarantine_objects(
        objects(spark, valid, repairable, unrepairable),
        str(tmp_path / "valid"),
        str(tmp_path / "quarantine"),
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "valid")).select("body"), [(valid,)]
    )
    for _ in range(2):
        result = quarantine.replay_quarantine(rejected_df, str(tmp_path / "recovered"))
        assert_rows_equal(
            result.recovered.select("repairs", "ingested_at"), [("current", "late")]
        )
        assert_rows_equal(result.still_invalid.select("body"), [(unrepairable,)])


def test_loads_append_to_same_table_and_quarantine_invalid_objects(
    spark, tmp_path, database
):
    table_name = f"{database}.weather_observations"
    load.load_objects(
        objects(spark, record(), record("soon"), "[]"),
        table_name,
        str(tmp_path / "quarantine"),
    )
    zones.append_parquet(processed(spark, ("soon", 9.0)), str(tmp_path / "processed"))
    load.load_processed(spark, str(tmp_path / "processed"), table_name)
    assert spark.table(table_name).columns == [
        *PROCESSED_SCHEMA.names,
        warehouse.DAY_COLUMN,
    ]
    assert_rows_equal(
        read_warehouse(spark, table_name).select("ingested_at", "temperature_c"),
        [(at(hours=10), 1.5), (None, 9.0)],
    )
    reasons_df = spark.read.parquet(str(tmp_path / "quarantine")).select("reason")
    assert_rows_equal(reasons_df, [("unreadable_time",), ("malformed_json",)])


@pytest.mark.parametrize("by_day", [False, True])
def test_merge_is_atomic_and_compatible_with_append_loads(
    spark, tmp_path, database, by_day
):
    table_name = f"{database}.weather_observations"
    existing_rows = [(at(), 10.0, 20.0, 1.0, 5.0, 5.0)] * 2 + [
        (at(days=-3), 10.0, 20.0, 2.0, 5.0, 5.0)
    ]
    warehouse.create_warehouse(spark, table_name, by_day)
    warehouse.append_to_warehouse(
        table(spark, "weather_observations", existing_rows), table_name
    )
    source_df = processed(
        spark,
        ("2026-01-06T01:00:00+01:00", 3.0),
        ("2026-01-07T00:00:00Z", 4.0),
        ("soon", 5.0),
    )
    with crash_in(files, "write_note"):
        load.merge_processed(source_df, table_name, str(tmp_path / "stopped"))
    assert_rows_equal(read_warehouse(spark, table_name), existing_rows)

    merged_df = load.merge_processed(source_df, table_name, str(tmp_path / "aside"))
    assert_rows_equal(
        merged_df.select("temperature_c", "action"),
        [(2.0, "kept"), (3.0, "replaced"), (4.0, "inserted")],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "aside")).select("ingested_at"), [("soon",)]
    )
    assert "Join" not in get_physical_plan(merged_df)
    rerun_df = load.merge_processed(source_df, table_name, str(tmp_path / "again"))
    assert_rows_equal(
        rerun_df.drop("action"), collect_sorted_rows(merged_df.drop("action"))
    )

    load.load_objects(
        objects(spark, record()), table_name, str(tmp_path / "quarantine")
    )
    for _ in range(2):
        assert_rows_equal(
            spark.table(table_name).select("temperature_c"),
            [(1.5,), (2.0,), (3.0,), (4.0,)],
        )
        spark.sql(f"DROP TABLE {table_name}")
        warehouse.create_warehouse(spark, table_name)


@pytest.mark.parametrize(
    "crash",
    [
        (warehouse, "append_to_warehouse"),
        (warehouse, "replace_days"),
        (catalog, "_drop_entry", 2),
    ],
)
def test_archive_recovers_from_crash_without_losing_or_duplicating_rows(
    spark, database, crash
):
    def make_rows(*day_offsets):
        return [
            (None if offset is None else at(days=offset), 10.0, 20.0, 1.0, None, 5.0)
            for offset in day_offsets
        ]

    recent_table = f"{database}.recent"
    archive_table = f"{database}.archive"
    cutoff = at(hours=12)
    for table_name, rows in (
        (recent_table, make_rows(-3, -3, 0, 0.5, 2, None)),
        (archive_table, make_rows(-3, 9)),
    ):
        warehouse.create_warehouse(spark, table_name)
        warehouse.append_to_warehouse(
            table(spark, "weather_observations", rows), table_name
        )
    with crash_in(*crash):
        archive_before(spark, recent_table, archive_table, cutoff)
    warehouse.append_to_warehouse(
        table(spark, "weather_observations", make_rows(-3)), recent_table
    )
    archive_before(spark, recent_table, archive_table, cutoff)
    assert archive_before(spark, recent_table, archive_table, cutoff) == 0
    assert_rows_equal(
        spark.table(recent_table).drop(warehouse.DAY_COLUMN), make_rows(0.5, 2, None)
    )
    assert_rows_equal(
        spark.table(archive_table).drop(warehouse.DAY_COLUMN),
        make_rows(-3, -3, -3, -3, 0, 9),
    )


def test_snapshot_upsert_is_atomic_and_idempotent(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    assert_rows_equal(
        upsert_latest(snapshot, processed(spark, ("b", 1.0))).select("action"),
        [("inserted",)],
    )
    batch_df = processed(spark, ("a", 9.0), ("c", None))
    with crash_in(files, "write_note"):
        upsert_latest(snapshot, batch_df)
    assert_rows_equal(snapshot.read(PER_LOCATION).select("ingested_at"), [("b",)])
    for action in ("updated", "kept"):
        upserted_df = upsert_latest(snapshot, batch_df)
        assert_rows_equal(
            upserted_df.select("ingested_at", "temperature_c", "action"),
            [("c", None, action)],
        )


def test_serve_latest_distinguishes_empty_table_from_missing_table(
    spark, tmp_path, database, caplog
):
    with pytest.raises(TableNotReady):
        serve.serve_latest(spark, database)
    with pytest.raises(TableNotReady):
        serve.serve_latest(spark, "no_such_database")
    zones.append_parquet(processed(spark), str(tmp_path / "processed"))
    catalog.register_table(
        spark, database, str(tmp_path / "processed"), "parquet", PROCESSED_SCHEMA
    )
    assert (
        serve.serve_latest(spark, database).isEmpty() and "no data yet" in caplog.text
    )


def test_snapshot_is_served_from_catalog_and_file_count_stays_bounded(
    spark, tmp_path, database, caplog
):
    with pytest.raises(TableNotReady):
        serve.serve_from_snapshot(spark, database)
    snapshot = Snapshot(spark, str(tmp_path / "the latest"), database)
    snapshot.publish()
    assert (
        serve.serve_from_snapshot(spark, database).isEmpty()
        and "no data yet" in caplog.text
    )

    other_location_rows = [
        ("0", float(latitude), 0.0, 1.0, None, None) for latitude in range(50)
    ] + [("z", *[None] * 5)]
    snapshot.fold(table(spark, "processed_observations", other_location_rows))
    file_counts = []
    for batch_id in range(6):
        dirs_before = snapshot.table.folders()
        snapshot.fold(processed(spark, (str(batch_id), 2.0)))
        assert len(snapshot.table.folders().items() - dirs_before.items()) == 1
        file_counts.append(len(data_files(tmp_path)))
    assert len(set(file_counts[2:])) == 1
    assert (
        json.loads(serve.serve_from_snapshot(spark, database).first().document)[
            "ingested_at"
        ]
        == "z"
    )
    assert_rows_equal(
        serve.serve_from_snapshot(spark, database, (10.0, 20.0)).select("ingested_at"),
        [("5",)],
    )


def test_serve_latest_pushes_down_filter_and_finds_newer_row_in_older_partition(
    spark, tmp_path, database
):
    transform.write_daily_partitions(
        raw_records(spark, ("a", "05"), ("z", "05"), ("m", "06")),
        str(tmp_path / "processed"),
    )
    catalog.register_table(
        spark,
        database,
        str(tmp_path / "processed"),
        "parquet",
        PROCESSED_SCHEMA,
        by_day=True,
    )
    latest_df = serve.serve_latest(spark, database)
    assert "GreaterThanOrEqual(ingested_at,m)" in get_physical_plan(latest_df)
    assert_rows_equal(latest_df.select("ingested_at"), [("z",)])


def test_export_writes_one_document_per_line(spark, tmp_path):
    observations_df = table(
        spark, "weather_observations", [(at(), 1.0, 2.0, None, 4.0, 5.0), (None,) * 6]
    )
    documents_df = serve.export_documents(observations_df, str(tmp_path / "out"))
    lines = [
        line.decode()
        for content in data_files(tmp_path).values()
        for line in content.splitlines()
    ]
    assert_rows_equal(documents_df.select("document"), [(line,) for line in lines])


@pytest.mark.parametrize("by_day", [False, True])
def test_dedupe_swaps_table_only_after_row_count_validation(
    spark, tmp_path, database, by_day
):
    df = processed(spark, ("a", 1.0), ("a", 1.0), ("a", None))
    if by_day:
        df = df.withColumns({"year": lit("2026"), "month": lit("01"), "day": lit("06")})
    zones.write_partitioned(df, str(tmp_path / "processed"))
    original_files = data_files(tmp_path / "processed")
    table_name = catalog.register_table(
        spark,
        database,
        str(tmp_path / "processed"),
        "parquet",
        PROCESSED_SCHEMA,
        by_day,
    )
    with crash_in(maintain, "_expect_rows"):
        maintain.dedupe_table(spark, table_name, str(tmp_path / "stopped"))
    assert catalog.open_table(spark, table_name).count() == 3

    assert_rows_equal(
        maintain.dedupe_table(spark, table_name, str(tmp_path / "clean")).select(
            "copies"
        ),
        [(2,), (1,)],
    )
    assert_rows_equal(spark.table(table_name), collect_sorted_rows(df.distinct()))
    assert_rows_equal(
        maintain.dedupe_table(spark, table_name, str(tmp_path / "again")).select(
            "copies"
        ),
        [(1,), (1,)],
    )
    assert data_files(tmp_path / "processed") == original_files


def test_dedupe_aborts_on_concurrent_append(spark, tmp_path, database):
    zone_path = str(tmp_path / "processed")
    original_write = zones.write_partitioned
    original_write(processed(spark, ("a", 1.0), ("a", 1.0)), zone_path)
    table_name = catalog.register_table(
        spark, database, zone_path, "parquet", PROCESSED_SCHEMA
    )

    def write_with_concurrent_append(*args, **kwargs):
        original_write(processed(spark, ("b", 2.0)), zone_path)
        original_write(*args, **kwargs)

    with mock.patch.object(
        zones, "write_partitioned", write_with_concurrent_append
    ), pytest.raises(RowCountMismatch):
        maintain.dedupe_table(spark, table_name, str(tmp_path / "clean"))
    assert catalog.open_table(spark, table_name).count() == 3


def test_compaction_preserves_values_and_malformed_records(spark, tmp_path):
    multiline_json = json.dumps(json.loads(record(notice="line\nbreak")), indent=2)
    landed_df = filter_partitioned_objects(
        objects(spark, record(), record(), multiline_json, "{cut\noff", "{cut\noff")
    )
    summary_df = maintain.compact_objects(
        landed_df, str(tmp_path / "packed"), str(tmp_path / "unreadable")
    )
    assert_rows_equal(summary_df, [("2026", "01", "06", 5, 2, 1, 2)])
    [content] = data_files(tmp_path / "packed/year=2026/month=01/day=06").values()
    compacted_records = [
        json.loads(line) for line in sorted(content.splitlines(), key=len)
    ]
    assert compacted_records == [json.loads(record()), json.loads(multiline_json)]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "unreadable")).select("body"),
        [("{cut\noff",)] * 2,
    )


def test_compaction_raises_on_row_count_mismatch(spark, tmp_path):
    original_write = zones.write_raw_bodies

    def write_single_row(df, *args, **kwargs):
        original_write(df.limit(1), *args, **kwargs)

    landed_df = filter_partitioned_objects(objects(spark, record("a"), record("b")))
    with mock.patch.object(zones, "write_raw_bodies", write_single_row), pytest.raises(
        RowCountMismatch
    ):
        maintain.compact_objects(
            landed_df, str(tmp_path / "packed"), str(tmp_path / "unreadable")
        )


def test_unify_types_preserves_partitions_and_raises_on_unexpected_column(
    spark, tmp_path
):
    zone_path = str(tmp_path / "old zone")
    df = processed(spark, ("a", 1.0)).withColumns(
        {"year": lit("2026"), "month": lit("01"), "day": lit("06")}
    )
    for variant_df in (
        df,
        df.withColumn("humidity_pct", lit(7).cast("long")),
        df.drop("humidity_pct"),
    ):
        zones.write_partitioned(variant_df, zone_path)
    unified_df = maintain.unify_types(
        spark, zone_path, str(tmp_path / "unified"), "humidity_pct"
    )
    expected = [(4.0, "double", "06"), (7.0, "bigint", "06"), (None, None, "06")]
    assert_rows_equal(unified_df.select("humidity_pct", "stored_type", "day"), expected)

    zones.write_partitioned(df.withColumn("feed", lit("x")), zone_path)
    with pytest.raises(LakeError, match="feed"):
        maintain.unify_types(spark, zone_path, str(tmp_path / "lossy"), "humidity_pct")
