"""Test the invariants of approximate and nondeterministic queries, whose exact output is unspecified."""

import json
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

from obslake.queries import analysis, dashboard, load_sql
from obslake.reports import sketches
from obslake.schema import OBSERVATION_COLUMNS
from tests.support import assert_matches_sql, at, collect_sorted_rows, run_sql, table


def assert_documents_match_rows(df):
    for *values, document in collect_sorted_rows(df):
        json_values = [
            None if isinstance(value, float) and not math.isfinite(value) else value
            for value in values
        ]
        assert "\n" not in document and list(json.loads(document).items()) == list(
            zip(OBSERVATION_COLUMNS, json_values)
        )


def test_serves_latest_observation_with_matching_document(spark, tables):
    latest_df = dashboard.serve_latest_observation(spark, tables)
    assert_matches_sql(
        latest_df.drop("document"), load_sql("stream_latest_observation"), tables
    )
    assert_documents_match_rows(latest_df)


def test_every_observation_is_exported(spark, tables):
    exported_df = dashboard.export_observation_documents(spark, tables)
    sql = load_sql("partial/observations_as_text")
    assert_matches_sql(exported_df.drop("document"), sql, tables)
    assert_documents_match_rows(exported_df)


def test_preview_returns_up_to_ten_table_rows(spark, tables):
    table_counts = Counter(
        map(repr, collect_sorted_rows(run_sql("FROM processed_observations", tables)))
    )
    preview_counts = Counter(
        map(repr, collect_sorted_rows(dashboard.preview_processed(spark, tables)))
    )
    assert preview_counts <= table_counts and preview_counts.total() == min(
        10, table_counts.total()
    )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, tables):
    sql = load_sql("partial/sorted_daily_values")
    sorted_values = {
        (day, metric): values
        for day, metric, values in collect_sorted_rows(run_sql(sql, tables))
    }
    estimates = collect_sorted_rows(analysis.approx_metric_quantiles(spark, tables))
    assert [row[:3] for row in estimates] == [
        (*key, pct) for key in sorted(sorted_values) for pct in (5, 25, 50, 75, 95, 99)
    ]
    assert estimates == sorted(estimates, key=lambda row: (row[:2], row[4]))
    for day, metric, percentile, reading_count, estimate in estimates:
        values = sorted_values[day, metric]
        assert reading_count == len(values) and values[0] <= estimate <= values[-1]
        assert (
            bisect_left(values, estimate)
            <= (percentile / 100 + 0.005) * reading_count + 1
        )
        assert (
            bisect_right(values, estimate)
            >= (percentile / 100 - 0.005) * reading_count - 1
        )


def test_approx_distinct_location_count_is_within_five_percent(spark, tables):
    sql = load_sql("partial/exact_distinct_locations")
    estimates = collect_sorted_rows(analysis.approx_distinct_locations(spark, tables))
    for (*actual, estimate), (*expected, exact) in zip(
        estimates, collect_sorted_rows(run_sql(sql, tables)), strict=True
    ):
        assert actual == expected and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_heavy_hitters_include_all_locations_above_two_percent(spark, tables):
    sql = load_sql("partial/processed_places")
    assert_heavy_hitters(
        analysis.approx_busiest_locations(spark, tables),
        collect_sorted_rows(run_sql(sql, tables)),
    )


def test_sketches_stay_accurate_with_far_more_locations_than_counters(spark):
    locations = [(index / 1000, 1e-5) for index in range(60_000)] + [
        (-1.0, 2.0)
    ] * 30_000
    locations += [(-2.0, 2.0)] * 1_900 + [(-3.0, 2.0)] * 900
    random.Random(7).shuffle(locations)
    rows = [
        (at(days=index % 3), *location, None, None, None)
        for index, location in enumerate(locations)
    ]
    observations_df = table(spark, "weather_observations", rows)
    assert_heavy_hitters(sketches.busiest_locations(observations_df), locations)
    daily_df = sketches.daily_location_sketches(observations_df)
    assert daily_df.filter("length(sketch) > 17000").isEmpty()
    [(_, count, estimate)] = collect_sorted_rows(
        sketches.estimate_distinct_locations(daily_df).filter("period = 'all'")
    )
    assert count == len(rows) and abs(estimate - 60_003) <= 0.05 * 60_003


def assert_heavy_hitters(df, locations):
    def make_key(latitude, longitude):
        return repr(latitude + 0.0), repr(longitude + 0.0)

    exact_counts = Counter(make_key(*location) for location in locations)
    total = len(locations)
    actual = [
        (make_key(latitude, longitude), estimate, row_count)
        for latitude, longitude, estimate, row_count in collect_sorted_rows(df)
    ]
    reported_keys = [key for key, *_ in actual]
    assert len(reported_keys) == len(set(reported_keys))
    assert {key for key, count in exact_counts.items() if count > 0.02 * total} <= set(
        reported_keys
    )
    for key, estimate, row_count in actual:
        assert (
            row_count == total
            and exact_counts[key] >= 0.01 * total
            and abs(estimate - exact_counts[key]) <= 0.005 * total
        )
