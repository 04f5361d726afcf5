"""Test the physical plan properties that determine how the jobs scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    timestamp_micros,
)

from obslake.functions.layout import filed_under
from obslake.models import temperature
from obslake.operators import observations, records, series
from obslake.operators.skew import join_with_hot_key_broadcast
from obslake.queries import all_queries
from obslake.reports import weather
from obslake.sources import zones
from obslake.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    write_raw_file,
    get_physical_plan,
    record,
    collect_sorted_rows,
)

# Maximum number of shuffles allowed per query.
EXPECTED_SHUFFLES = {
    "build_request_urls": 0,
    "flatten_lenient": 0,
    "flatten_by_source_mapping": 0,
    "normalize_reported_units": 0,
    "find_misfiled_records": 0,
    "serve_latest_observation": 0,
    "decode_response_bodies": 1,
    "latest_per_location": 1,
    "list_zone_objects": 1,
    "days_to_refresh": 1,
    "approx_metric_quantiles": 1,
    "reconcile_raw_with_processed": 2,
    "observation_gaps": 2,
    "daily_location_summary": 2,
    "daily_extreme_locations": 2,
    "fit_daily_temperature_cycle": 2,
    "stuck_value_runs": 3,
    "temperature_spikes": 3,
    "hourly_series_filled": 3,
    "interpolate_temperature_grid": 3,
    "forecast_error_by_lead": 4,
    "conditions_as_of_request": 5,
}


@pytest.fixture
def plan_of(spark, realistic_tables):
    return lambda name: get_physical_plan(all_queries()[name](spark, realistic_tables))


@pytest.fixture
def fixed_plans(spark):
    """Disable AQE and automatic broadcast joins so Spark neither mitigates skew nor coalesces small partitions."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_queries_avoid_python_udfs_and_stay_within_shuffle_limit(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert len(re.findall("Exchange ", plan)) <= EXPECTED_SHUFFLES[name]


def test_rolling_statistics_shuffle_rows_twice_and_bucket_totals_twice(
    fixed_plans, plan_of
):
    plan = plan_of("rolling_24h_statistics")
    assert (
        plan.count("- Exchange "),
        plan.count("ReusedExchange"),
        plan.count("FileScan"),
    ) == (4, 1, 1)


def test_latest_observation_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject(limit=1" in plan_of("serve_latest_observation")


def test_daily_rankings_apply_window_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit.*Partial", plan_of("daily_extreme_locations"))


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    gaps_plan = plan_of("observation_gaps")
    assert (
        "ReadSchema: struct<ingested_at:timestamp,latitude:double,longitude:double>"
        in gaps_plan
    )
    assert "PushedFilters: [IsNotNull(ingested_at)" in gaps_plan
    assert "body" not in plan_of("days_to_refresh")


def test_each_body_is_parsed_once(spark, realistic_tables, plan_of):
    valid_df, _ = records.split_invalid(
        records.validate_and_flatten(read_table(spark, realistic_tables, "raw_objects"))
    )
    for plan in (
        get_physical_plan(valid_df),
        plan_of("forecast_error_by_lead"),
        plan_of("flatten_by_source_mapping"),
    ):
        assert plan.count("parseJson") == 1 and "get_json_object" not in plan


def test_date_filter_prunes_partitions(spark, tmp_path):
    write_raw_file(tmp_path, 6, "a.json", record())
    filtered_df = zones.read_raw(spark, str(tmp_path)).where(
        filed_under() == date(2026, 1, 6).isoformat()
    )
    assert re.search(
        r"PartitionFilters: \[\(?concat_ws", get_physical_plan(filtered_df)
    )


def test_single_hot_key_is_distributed_across_tasks(spark, fixed_plans):
    df = spark.range(20_000).selectExpr(
        "id DIV 20000 AS key", "timestamp_seconds(id) AS time", "id % 7 AS value"
    )
    counts_df = df.groupBy("key").agg(count("*").alias("rows"))
    multi_day_df = df.withColumn(
        "time", expr("timestamp_seconds(20 * unix_seconds(time))")
    )
    results = [
        series.with_adjacent_rows(df, ["key"], "time"),
        series.with_row_number(df, ["key"], "time", "position"),
        series.collapse_runs(df, ["key"], "time", ["value"]),
        series.as_of_join(
            df.selectExpr("key", "time AS asked"), df, ["key"], "asked", "time"
        ),
        series.rolling_statistics(multi_day_df, ["key"], "time", "value", 24),
        join_with_hot_key_broadcast(df, counts_df, ["key"], weight="rows"),
        join_with_hot_key_broadcast(
            spark.range(20_000, numPartitions=200).selectExpr("id DIV 20000 AS key"),
            counts_df,
            ["key"],
            "rows",
        ),
    ]
    assert max(map(share_of_busiest_task, results)) < 1 / 4


def test_burst_is_distributed_across_tasks(spark, fixed_plans):
    same_time_df = spark.range(20_000).selectExpr(
        "id DIV 20000 AS key", "timestamp_seconds(id DIV 20000) AS time", "id"
    )
    same_time_df = same_time_df.withColumn("value", col("id") % 7)
    same_second_df = same_time_df.withColumn("time", timestamp_micros("id"))

    def get_max_task_shares(range_bounds):
        results = [
            series.with_adjacent_rows(
                same_time_df, ["key"], "time", tie_break=["id"], cuts=range_bounds
            ),
            series.with_row_number(
                same_time_df, ["key"], "time", "position", ["id"], range_bounds
            ),
            series.collapse_runs(
                same_time_df, ["key"], "time", ["value"], ["id"], range_bounds
            ),
            series.as_of_join(
                same_time_df,
                same_second_df,
                ["key"],
                "time",
                "time",
                ["id"],
                range_bounds,
            ),
            series.rolling_statistics(
                same_second_df, ["key"], "time", "value", 24, range_bounds
            ),
        ]
        return list(map(share_of_busiest_task, results))

    assert (
        min(get_max_task_shares(frozenset())) > 0.99
        and max(get_max_task_shares(None)) < 1 / 4
    )


def test_hourly_series_task_size_stays_bounded_with_many_locations(
    spark, fixed_plans, monkeypatch
):
    monkeypatch.setattr(observations, "_ROWS_PER_TASK", 2_000, raising=False)
    row_count = 2_000 * 4 * max(8, spark.sparkContext.defaultParallelism)
    readings_df = generate_readings(
        spark,
        row_count,
        "timestamp_seconds(id % 10 * 3600)",
        latitude="id DIV 10 / 1e4",
    )
    for transform in (temperature._build_hourly_features, weather.filled_hourly_series):
        assert share_of_busiest_task(transform(readings_df)) * row_count < 2 * 2_000


def test_skewed_hour_is_averaged_over_distinct_readings(spark):
    burst_df = generate_readings(spark, 7_000, "timestamp_micros(id)", latitude="0")
    duplicates_df = burst_df.where("temperature_c = 0").withColumns(
        {"latitude": lit(-0.0), "temperature_c": lit(-0.0)}
    )
    hourly_df = observations.aggregate_hourly_temperatures(
        burst_df.union(duplicates_df)
    )
    assert_rows_equal(
        hourly_df.select("latitude", "hour", "readings", "temperature_c"),
        [(0.0, 0, 7_000, 3.0)],
    )


def test_hot_rows_are_deduplicated_before_hourly_repartition(spark):
    distinct_df = generate_readings(spark, 14_000, "timestamp_micros(id)", latitude="0")
    duplicates_df = generate_readings(
        spark, 7_000, "timestamp_micros(0)", latitude="0"
    ).withColumn("temperature_c", lit(0.0))
    readings_df = distinct_df.union(duplicates_df)
    assert observations._deduplicate_hot_rows(readings_df, 21_000).count() == 14_000
    assert_rows_equal(
        observations.aggregate_hourly_temperatures(readings_df).select(
            "readings", "temperature_c"
        ),
        [(14_000, 3.0)],
    )


def generate_readings(spark, row_count, time_expr, latitude):
    return spark.range(row_count).selectExpr(
        f"{time_expr} AS ingested_at",
        f"double({latitude}) AS latitude",
        "2D AS longitude",
        "double(id % 7) AS temperature_c",
        "double('nan') AS wind_speed_kmh",
        "double(NULL) AS humidity_pct",
    )


def share_of_busiest_task(result):
    # Hash all columns so Spark cannot prune the operators under test.
    tasks_df = result.select(
        spark_partition_id().alias("task"), F.hash(*result.columns).alias("hash")
    )
    partition_sizes = [
        size
        for _, size, _ in collect_sorted_rows(
            tasks_df.groupBy("task").agg(count("*"), F.max("hash"))
        )
    ]
    return max(partition_sizes) / sum(partition_sizes)
