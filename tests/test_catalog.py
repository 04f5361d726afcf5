"""Tests for crawlers, schema evolution and catalog registration."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from obslake.errors import LakeError, TypeConflict
from obslake.plans import crawl, maintain
from obslake.schema import PROCESSED_SCHEMA
from obslake.sources import catalog, files, zones
from tests.support import (
    assert_rows_equal,
    at,
    crash_in,
    data_files,
    write_raw_file,
    record,
    table,
)


def changed(crawl_result):
    return {
        change.field_path: change[1:]
        for change in crawl_result.changes
        if change.change != "unchanged"
    }


def test_crawl_makes_raw_zone_queryable_and_is_idempotent(spark, tmp_path, database):
    raw_zone = tmp_path / "raw"
    write_raw_file(
        raw_zone, 6, "2026-01-06T10:00:00+00:00.json", record(hourly={"time": ["t"]})
    )
    write_raw_file(raw_zone, 7, "packed.jsonl", record(), '{"only_in_rejects": 1}', "")
    first_crawl = crawl.crawl_raw(spark, database, str(raw_zone))
    entry = catalog.describe_table(spark, first_crawl.table)

    assert (
        first_crawl.skipped_records == 1
        and "only_in_rejects" not in first_crawl.found.names
    )
    result_df = spark.sql(
        f"SELECT payload.hourly.time[0], month, day FROM {database}.raw WHERE day = '06'"
    )
    assert_rows_equal(result_df, [("t", "01", "06")])
    assert changed(crawl.crawl_raw(spark, database, str(raw_zone))) == {}
    assert catalog.describe_table(spark, first_crawl.table) == entry


def test_schema_evolution_adds_fields_widens_types_and_keeps_missing_fields(
    spark, tmp_path, database, caplog
):
    raw_zone = tmp_path / "raw"
    write_raw_file(raw_zone, 6, "a.json", record(cached=True, compute_ms=3))
    crawl.crawl_raw(spark, database, str(raw_zone))
    write_raw_file(raw_zone, 6, "a.json", record(compute_ms=3))
    write_raw_file(raw_zone, 7, "b.json", record(compute_ms=0.5, elevation=38))
    files_before = data_files(raw_zone)

    assert changed(crawl.crawl_raw(spark, database, str(raw_zone))) == {
        "payload.cached": ("missing", "boolean", "boolean"),
        "payload.compute_ms": ("changed", "bigint", "double"),
        "payload.elevation": ("added", None, "bigint"),
    }
    assert "payload.cached" in caplog.text and data_files(raw_zone) == files_before
    result_df = spark.table(f"{database}.raw").select(
        "day", "payload.cached", "payload.compute_ms", "payload.elevation"
    )
    assert_rows_equal(result_df, [("06", None, 3.0, None), ("07", None, 0.5, 38)])


def test_partial_crawl_does_not_narrow_schema(spark, tmp_path, database):
    raw_zone = tmp_path / "raw"
    write_raw_file(raw_zone, 6, "a.json", record(compute_ms=0.5, cached=True))
    crawl.crawl_raw(spark, database, str(raw_zone))
    write_raw_file(raw_zone, 7, "b.json", record(compute_ms=3))
    assert (
        changed(
            crawl.crawl_raw(spark, database, str(raw_zone), days=[date(2026, 1, 7)])
        )
        == {}
    )
    assert_rows_equal(
        spark.table(f"{database}.raw").select("payload.compute_ms"), [(0.5,), (3.0,)]
    )


def test_interrupted_table_replacement_keeps_missing_fields(spark, tmp_path, database):
    raw_zone = tmp_path / "raw"
    write_raw_file(raw_zone, 6, "a.json", record(cached=True))
    crawl.crawl_raw(spark, database, str(raw_zone))
    write_raw_file(raw_zone, 6, "a.json", record(elevation=38))
    with crash_in(catalog, "finish_replacement", call=3):
        crawl.crawl_raw(spark, database, str(raw_zone))
    assert not spark.catalog.tableExists(f"{database}.raw")
    crawl.crawl_raw(spark, database, str(raw_zone))
    assert_rows_equal(
        spark.table(f"{database}.raw").select("payload.cached", "payload.elevation"),
        [(None, 38)],
    )


def test_processed_crawl_merges_schemas_of_all_files(spark, tmp_path, database):
    zone = str(tmp_path / "processed")
    zones.append_parquet(spark.range(2).select(lit(1.0).alias("latitude")), zone)
    zones.append_parquet(spark.range(3).select(lit("x").alias("feed")), zone)
    report = crawl.build_column_report(
        spark, crawl.crawl_processed(spark, database, zone)
    )
    assert_rows_equal(
        report, [("latitude", "double", "added", 2), ("feed", "string", "added", 3)]
    )


def test_mixed_type_crawl_widens_integers_to_double_and_rejects_strings(
    spark, tmp_path, database
):
    zone = str(tmp_path / "processed")
    table_name = f"{database}.processed"
    for value in ("55L", "0.5D"):
        zones.append_parquet(spark.sql(f"SELECT {value} AS humidity_pct"), zone)
    with pytest.raises(TypeConflict, match="crawl-mixed"):
        crawl.crawl_processed(spark, database, zone)
    with crash_in(files, "write_note"):
        maintain.crawl_mixed_type_zone(spark, database, zone)

    report = maintain.crawl_mixed_type_zone(spark, database, zone)
    assert_rows_equal(report, [("humidity_pct", "bigint,double", "double", 2, 2, 2)])
    repaired_files = data_files(zone)
    maintain.crawl_mixed_type_zone(spark, database, zone)
    assert data_files(zone) == repaired_files
    zones.append_parquet(spark.sql("SELECT 7L AS humidity_pct"), zone)
    maintain.crawl_mixed_type_zone(spark, database, zone)

    zones.append_parquet(spark.sql("SELECT 'damp' AS humidity_pct"), zone)
    with pytest.raises(TypeConflict, match="humidity_pct"):
        maintain.crawl_mixed_type_zone(spark, database, zone)
    assert_rows_equal(spark.table(table_name), [(55.0,), (0.5,), (7.0,)])


def test_register_lake_is_idempotent_and_drop_table_keeps_files(spark, tmp_path):
    root = tmp_path / "it's a lake"
    write_raw_file(root / "raw", 6, "a.json", record())
    zones.append_parquet(
        table(spark, "processed_observations", [(None,) * 6]), str(root / "processed")
    )
    files_before = data_files(root)
    table_names = crawl.register_lake(spark, str(root), "my-site")
    entries = [catalog.describe_table(spark, name) for name in table_names]

    assert (
        crawl.register_lake(spark, str(root), "my-site")
        == table_names
        == ["my_site_lake.raw", "my_site_lake.processed"]
    )
    assert [catalog.describe_table(spark, name) for name in table_names] == entries
    assert_rows_equal(
        catalog.discover_partitions(spark, table_names[0]), [("2026", "01", "06")]
    )
    for name in table_names:
        assert spark.table(name).count() == 1
        spark.sql(f"DROP TABLE {name}")
    assert data_files(root) == files_before


def test_register_table_does_not_replace_managed_table(spark, tmp_path, database):
    spark.range(1).write.saveAsTable(f"{database}.processed")
    with pytest.raises(LakeError):
        catalog.register_table(
            spark, database, str(tmp_path / "processed"), "parquet", PROCESSED_SCHEMA
        )
    assert spark.table(f"{database}.processed").count() == 1


def test_partition_sync_keeps_missing_partitions_and_is_idempotent(
    spark, tmp_path, caplog
):
    registry = crawl.open_partition_registry(spark, str(tmp_path))
    registry.replace(table(spark, "catalog_partitions", [("raw", "2020", "01", "01")]))
    objects_df = table(
        spark, "raw_objects", [("raw/year=2026/month=1/day=06/a.json", at(), "")]
    )
    assert_rows_equal(
        crawl.sync_partitions(objects_df, registry).select("year", "state"),
        [("2020", "vanished"), ("2026", "new")],
    )
    synced_version = registry.version()
    second_sync_df = crawl.sync_partitions(objects_df, registry)
    assert_rows_equal(
        second_sync_df.select("year", "state"),
        [("2020", "vanished"), ("2026", "known")],
    )
    assert registry.version() == synced_version and "raw/year=2020" in caplog.text
    assert_rows_equal(
        registry.read(), [("raw", "2020", "01", "01"), ("raw", "2026", "1", "06")]
    )


def test_partition_discovery_does_not_gather_file_stats(spark, tmp_path, database):
    write_raw_file(tmp_path / "raw", 6, "a.json", record())
    table_name = crawl.crawl_raw(spark, database, str(tmp_path / "raw")).table
    assert_rows_equal(
        catalog.discover_partitions(spark, table_name), [("2026", "01", "06")]
    )
    partition_metadata = spark.sql(
        f"DESCRIBE EXTENDED {table_name} PARTITION (year = '2026', month = '01', day = '06')"
    ).collect()
    assert "numFiles" not in str(partition_metadata)
    assert spark.conf.get("spark.sql.hive.gatherFastStats") == "true"
