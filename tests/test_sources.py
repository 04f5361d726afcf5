"""Test data lake zones, versioned tables, object listing and scratch storage."""

import bz2
import gzip
import tracemalloc
import zlib
from datetime import date
from itertools import permutations
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
import pytest

from obslake.errors import LakeError
from obslake.reports.zones import inventory
from obslake.schema import PROCESSED_SCHEMA, with_date_partition_fields
from obslake.sources import files, listing, scratch, warehouse, zones
from obslake.sources.listing import list_objects
from obslake.sources.tables import create_small_dataframe
from obslake.sources.versioned import VersionedTable, utc_day
from tests.support import (
    assert_rows_equal,
    at,
    crash_in,
    data_files,
    write_raw_file,
    record,
    collect_sorted_rows,
    table,
)


def by_day(spark, *readings):
    """Build a processed DataFrame with date partition columns from (day of January, temperature) pairs."""
    rows = [
        (None, None, None, temperature, None, None, "2026", "01", day)
        for day, temperature in readings
    ]
    return create_small_dataframe(
        spark, rows, with_date_partition_fields(PROCESSED_SCHEMA)
    )


def test_partition_overwrite_preserves_other_days_and_zero_padding(spark, tmp_path):
    zones.write_partitioned(by_day(spark, ("06", 1.0), ("07", 2.0)), str(tmp_path))
    zones.write_partitioned(by_day(spark, ("06", 3.0)), str(tmp_path))
    files_before = data_files(tmp_path / "year=2026/month=01/day=06")
    zones.write_partitioned(by_day(spark, ("07", 4.0)), str(tmp_path), "replace_days")
    assert (
        files_before
        and data_files(tmp_path / "year=2026/month=01/day=06") == files_before
    )
    stored_df = zones.scan_processed(spark, str(tmp_path), by_day=True).select(
        "month", "day", "temperature_c"
    )
    assert_rows_equal(
        stored_df, [("01", "06", 1.0), ("01", "06", 3.0), ("01", "07", 4.0)]
    )


def test_write_partitions_by_available_date_columns(spark, tmp_path):
    zones.write_partitioned(by_day(spark, ("06", 1.0)).drop("day"), str(tmp_path))
    assert {name.rpartition("/")[0] for name in data_files(tmp_path)} == {
        "year=2026/month=01"
    }


def test_rejects_writes_that_would_lose_data(spark, tmp_path):
    with pytest.raises(ValueError):
        zones.write_partitioned(
            by_day(spark).select("latitude"), str(tmp_path), "replace_days"
        )
    (tmp_path / "_spark_metadata").mkdir()
    for write in (zones.write_partitioned, zones.append_parquet):
        with pytest.raises(LakeError, match="file sink"):
            write(by_day(spark), str(tmp_path))


def test_rejects_mixing_partitioned_and_unpartitioned_files(spark, tmp_path):
    for first_write, second_write in permutations(
        [zones.write_partitioned, zones.append_parquet]
    ):
        first_write(by_day(spark, ("06", 1.0)), str(tmp_path / first_write.__name__))
        with pytest.raises(LakeError, match="date folders"):
            second_write(
                by_day(spark, ("06", 2.0)), str(tmp_path / first_write.__name__)
            )


def test_append_does_not_commit_files_staged_by_killed_job(spark, tmp_path, database):
    df = table(spark, "weather_observations", [(at(), 1.0, 2.0, 3.0, 4.0, 5.0)])
    table_name = f"{database}.typed"
    table_dir = tmp_path / "warehouse/typed"
    warehouse.create_warehouse(spark, table_name, by_day=False)
    appends = [
        (zones.append_parquet, table_dir),
        (zones.write_partitioned, table_dir),
        (warehouse.append_to_warehouse, table_name),
    ]
    for expected_count, (append, target) in enumerate(appends, start=1):
        df.write.parquet(
            str(table_dir / "_temporary/0/task_202601060000_0001_m_000000")
        )
        append(df, str(target))
        assert warehouse.read_warehouse(spark, table_name).count() == expected_count


def test_read_day_scans_only_requested_partition(spark, tmp_path):
    write_raw_file(tmp_path, 6, "2026-01-06T10:00:00+00:00.json", record("six"))
    write_raw_file(tmp_path, 7, "packed.jsonl", record("seven"), record("seven"))
    day_df = zones.read_day(spark, str(tmp_path), date(2026, 1, 6))
    assert all("day=06" in name for name in day_df.inputFiles())
    assert_rows_equal(
        day_df.select("ingested_at", "month", "day"), [("six", "01", "06")]
    )
    assert zones.read_day(spark, str(tmp_path), date(2026, 1, 8)).isEmpty()
    assert zones.read_raw(spark, str(tmp_path)).count() == 3


def test_single_record_files_are_read_whole_even_if_empty(spark, tmp_path):
    root = tmp_path / "my lake"
    write_raw_file(
        root / "raw", 6, "2026-01-06T10:00:00+00:00.json", "{", '"unit": "°C"}'
    )
    write_raw_file(root / "raw", 7, "failed upload.json")
    bodies_df = zones.read_raw_bodies(spark, str(root / "raw"))
    assert_rows_equal(
        bodies_df.select("day", "body"), [("06", '{\n"unit": "°C"}'), ("07", "")]
    )
    assert_rows_equal(
        zones.read_objects(spark, str(root))
        .filter("landed_at IS NOT NULL")
        .select("object_key", "body"),
        [
            (
                "raw/year=2026/month=01/day=06/2026-01-06T10:00:00+00:00.json",
                '{\n"unit": "°C"}',
            ),
            ("raw/year=2026/month=01/day=07/failed upload.json", ""),
        ],
    )


def test_single_record_files_are_excluded_from_file_index(spark, tmp_path):
    for poll in range(40):
        write_raw_file(tmp_path, 6, f"{poll}.json", "{", f'"poll": {poll}}}')
    write_raw_file(tmp_path, 6, "beside.jsonl", record(), record())
    write_raw_file(tmp_path, 7, "alone.jsonl", record())
    bodies_df = zones.read_raw_bodies(spark, str(tmp_path))
    assert {name.rpartition("/")[2] for name in bodies_df.inputFiles()} == {
        "beside.jsonl",
        "alone.jsonl",
    }
    single_record_rows = [("06", f'{{\n"poll": {poll}}}') for poll in range(40)]
    assert_rows_equal(
        bodies_df.select("day", "body"),
        [*single_record_rows, ("06", record()), ("06", record()), ("07", record())],
    )


def test_listing_based_read_matches_file_scan(spark, tmp_path):
    zone_dir = tmp_path / "my lake"
    lines = b"{\r\n}\n"
    # All file names and contents, including the corrupt ones, are synthetic.
    contents = {
        "10:00:00+00:00 [a]{b} 50%20 #?°.json": lines,
        "10:00:00+00:00 [a]{b} 50%20 #?°.jsonl": lines,
        "far/below/deep.json": lines,
        "far/below/part-0": lines,
        "marked.json": b"\xef\xbb\xbf{}",
        "latin.json": b'"\xb0C"',
        "long.json": b" " * 5_000_000,
        "a.json.gz": gzip.compress(lines),
        "a.json.bz2": bz2.compress(lines),
        "a.json.deflate": zlib.compress(lines),
        "a.jsonl.gz": gzip.compress(lines),
        "a.json._COPYING_": b"{",
        "_hidden.json": lines,
    }
    for name, content in contents.items():
        path = zone_dir / "year=2026/month=01/day=06" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    listed_rows, scanned_rows = (
        collect_sorted_rows(
            read(spark, str(zone_dir)).selectExpr(
                "source_file", "md5(body)", "year", "month", "day"
            )
        )
        for read in (zones.read_raw_bodies, zones.read_filled_files)
    )
    assert listed_rows == scanned_rows and len(listed_rows) == 14


def test_reading_many_jsonl_files_skips_indexing_small_ones_and_matches_file_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zones, "_FEW_PACKED_FILES", 3)
    monkeypatch.setattr(zones, "_SPLITTABLE_BYTES", 100_000)
    zone_dir = tmp_path / "my lake"
    lines = b"1\r\n2\r3\n\n4"
    bom = b"\xef\xbb\xbf"
    # All file names and contents, including the corrupt ones, are synthetic.
    contents = {
        "06/10:00:00+00:00 [a]{b} 50%20 #?°.jsonl": lines,
        "06/far/below/part-0": lines + b"\r",
        "06/marked.ndjson": bom + b"{}\n" + bom + b"{}\n",
        "06/only_mark.jsonl": bom,
        "06/blank.jsonl": bom + b"\n",
        "06/empty.jsonl": b"",
        "06/latin.jsonl": b'"\xb0C\x85\x0b\x0c\x1c\x00\xe2\x80\xa8"',
        "06/chunked.jsonl": b"1\r\n" * 10_000,
        "06/large.jsonl": b" " * 100_000 + lines,
        "06/single.json": lines,
        "06/a.jsonl.deflate": zlib.compress(lines),
        "07/long.jsonl.gz": gzip.compress(b" " * 5_000_000 + lines),
        "07/appended.jsonl.gz": gzip.compress(b"1\n") + gzip.compress(b"2\n"),
        "07/empty.jsonl.gz": gzip.compress(b""),
        "07/a.jsonl.bz2": bz2.compress(lines),
        "07/part-1._COPYING_": b"{",
        "08/alone.jsonl": b" " * 100_000 + lines,
    }
    for name, content in contents.items():
        path = zone_dir / f"year=2026/month=01/day={name}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    listed_df, scanned_df = (
        read(spark, str(zone_dir))
        for read in (zones.read_raw_bodies, zones.read_filled_files)
    )
    indexed_files = {name.rpartition("/")[2] for name in listed_df.inputFiles()}
    assert indexed_files == {"large.jsonl", "alone.jsonl", "a.jsonl.deflate"}
    columns = ["source_file", "md5(body)", "year", "month", "day"]
    actual = collect_sorted_rows(listed_df.selectExpr(*columns))
    assert (
        actual == collect_sorted_rows(scanned_df.selectExpr(*columns))
        and len(actual) == 10_042
    )


def test_empty_zone_returns_no_rows_and_missing_zone_raises(spark, tmp_path):
    assert zones.read_raw_bodies(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        zones.read_raw_bodies(spark, str(tmp_path / "typo"))


def test_inventory_of_local_directory(spark, tmp_path):
    root = tmp_path / "my lake"
    sizes = {
        "raw/year=2026/month=01/day=06/2026-01-06T10:00:00+00:00.json": 5,
        "raw/year=2026/month=01/day=06/empty.json": 0,
        "raw/year=2026/month=01/day=06/_SUCCESS": 0,
        "raw/year=2026/month=01/day=06/far/below/deep.json": 2,
        "raw/manual upload/a.json": 7,
        "staging/b.json": 1,
        "top.json": 3,
    }
    for key, size in sizes.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(b"x" * size)
    assert_rows_equal(
        inventory(list_objects(spark, str(root), "raw/")).drop("last_landed_at"),
        [
            ("raw/year=2026/month=01/day=06", "raw", 2, 1, 5, 5),
            ("raw/year=2026/month=01/day=06/far/below", "raw", 1, 0, 2, 2),
            ("raw/manual upload", "raw", 1, 0, 7, 7),
        ],
    )
    assert (
        list_objects(spark, str(root))
        .filter("landed_at <= current_timestamp()")
        .count()
        == 6
    )


def list_in_single_task(directory):
    root_batch = pa.RecordBatch.from_pylist(
        [{"object_key": "", "is_folder": True}], listing._LISTING_SCHEMA
    )
    return listing._open_folders(directory.as_uri(), "", True, iter([root_batch]))


def test_listing_memory_does_not_grow_with_directory_size(tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "_ENTRIES_PER_BATCH", 100)

    def measure_peak_bytes(file_count):
        for poll in range(file_count):
            (tmp_path / f"{poll}.json").touch()
        tracemalloc.start()
        try:
            assert sum(map(len, list_in_single_task(tmp_path))) == file_count
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    # Discard the first run, which includes import overhead.
    _, small_peak, large_peak = map(measure_peak_bytes, (500, 500, 10_000))
    assert large_peak < 2 * small_peak


def test_local_listing_matches_generic_filesystem_listing(tmp_path, monkeypatch):
    for name in ("10:00:00+00:00 °.json", "_SUCCESS", ".a.crc"):
        write_raw_file(tmp_path / "raw", 6, name, record())
    write_raw_file(tmp_path / "raw/_temporary", 6, "a.json")
    for name, target in {"linked": "raw", "broken": "nowhere", "loop": "loop"}.items():
        (tmp_path / name).symlink_to(tmp_path / target)

    def list_files():
        return [
            row
            for row in collect_sorted_rows(
                pa.Table.from_batches(list_in_single_task(tmp_path))
            )
            if not row[-1]
        ]

    local_files = list_files()
    generic_fs = pa.fs.SubTreeFileSystem(str(tmp_path.parent), pa.fs.LocalFileSystem())
    monkeypatch.setattr(listing, "_open_store", lambda _: (generic_fs, tmp_path.name))
    assert local_files == list_files() and len(local_files) == 2
    assert all(
        mtime == generic_fs.get_file_info(f"{tmp_path.name}/{key}").mtime
        for key, _, mtime, _ in local_files
    )


@pytest.fixture
def versioned(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), "time timestamp, value int", utc_day("time")
    )
    assert versioned_table.read().isEmpty()
    versioned_table.replace(
        create_small_dataframe(
            spark, [(at(), 1), (at(days=1), 2), (None, 3)], versioned_table.schema
        )
    )
    return versioned_table


def test_upsert_rewrites_only_affected_partitions_and_preserves_reader_snapshots(
    spark, versioned
):
    previous_version = versioned.version()
    snapshot_df = versioned.read()
    updates_df = create_small_dataframe(
        spark, [(at(days=1), 20), (at(days=2), 30)], versioned.schema
    )
    assert versioned.upsert(updates_df, ["time"]) == ["2026-01-07", "2026-01-08"]
    assert (
        versioned.version().folders["2026-01-06"]
        == previous_version.folders["2026-01-06"]
    )
    assert_rows_equal(versioned.read().select("value"), [(1,), (20,), (30,), (3,)])
    assert_rows_equal(snapshot_df.select("value"), [(1,), (2,), (3,)])


def test_writer_deletes_own_superseded_folders_and_only_lists_others(
    spark, tmp_path, versioned
):
    initial_folders = versioned.folders()
    second_writer = VersionedTable(
        spark, versioned.root, versioned.schema, versioned.part, kept_versions=2
    )
    file_counts = []
    for value in range(5):
        second_writer.upsert(
            create_small_dataframe(spark, [(at(), value)], versioned.schema), ["time"]
        )
        file_counts.append(len(data_files(tmp_path)))
        assert second_writer.superseded_folders() == (
            [initial_folders["2026-01-06"]] if value else []
        )
    assert len(set(file_counts[1:])) == 1 and all(
        map(data_files, initial_folders.values())
    )
    assert_rows_equal(second_writer.read().select("value"), [(4,), (2,), (3,)])


def test_write_interrupted_before_commit_is_not_visible(spark, versioned):
    with crash_in(files, "move"):
        versioned.replace(create_small_dataframe(spark, [(at(), 10)], versioned.schema))
    assert_rows_equal(versioned.read().select("value"), [(1,), (2,), (3,)])


def test_replace_rejects_overwriting_undeclared_partition(spark, versioned):
    with pytest.raises(LakeError):
        versioned.replace(
            create_small_dataframe(spark, [(at(), 10)], versioned.schema),
            parts=["2026-01-07"],
        )


def test_scratch_data_is_written_to_shared_folder_and_cleaned_up(spark):
    with scratch.stored(spark.range(3), "numbers") as numbers_df:
        paths = [Path(urlsplit(name).path) for name in numbers_df.inputFiles()]
        assert numbers_df.count() == 3
    shared_dir = urlsplit(scratch.shared_folder(spark)).path
    assert paths and all(
        path.is_relative_to(shared_dir) and not path.exists() for path in paths
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    cluster_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.shared_folder(cluster_session) == "hdfs:///shared"
