"""Compare the bucketed time series operators and other skew-resistant operators with pure Python references."""

import bisect
import itertools
import random
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.sql.functions import count

from obslake.operators import series
from obslake.operators.bursts import sample_range_bounds, find_range_index
from obslake.operators.latest import get_latest_distinct
from obslake.operators.skew import join_with_hot_key_broadcast
from obslake.schema import PROCESSED_SCHEMA
from obslake.sources.tables import create_small_dataframe
from tests.support import assert_rows_equal, at

SERIES_SCHEMA = "key int, time timestamp, id int, value int"


@pytest.fixture(scope="module")
def points():
    """Return rows for hot, sparse, single-row and null keys, with many ties and timestamps on bucket boundaries."""
    rng = random.Random(1)
    offsets = [0, 0, 1e-6, 10, 30, 59.999999]
    minutes = [0, 1, 2, 59, 60, 61, 180, 181]
    hot_rows = [
        (1, at(minutes=rng.choice(minutes), seconds=rng.choice(offsets)))
        for _ in range(400)
    ]
    sparse_rows = [
        (key, at(minutes=20 * rng.randrange(-30, 30)))
        for key in (2, None)
        for _ in range(40)
    ]
    rows = [*hot_rows, *sparse_rows, (3, at())]
    return [
        (key, time, index, rng.choice([1, 1, 1, 2, None]))
        for index, (key, time) in enumerate(rows)
    ]


@pytest.fixture(params=["no cuts", "cuts found", "a cut at every row"])
def cuts(request, points):
    """Parametrize the range bounds used to split buckets, which must not affect any result."""
    per_row_bounds = frozenset(
        (round(time.timestamp() * 1e6), index) for _, time, index, _ in points
    )
    return {
        "no cuts": frozenset(),
        "cuts found": None,
        "a cut at every row": per_row_bounds,
    }[request.param]


def group_by_key(points):
    for key in {point[0] for point in points}:
        yield sorted(
            (point for point in points if point[0] == key), key=lambda point: point[1:3]
        )


@pytest.mark.parametrize("number", [0, 1, 2, 7, 8, 9])
def test_find_range_index_matches_bisect_right(spark, number):
    bounds = [(index // 2, index % 2 * 2) for index in range(number)]
    grid = list(itertools.product(range(-1, 6), range(-1, 4)))
    indexed_df = create_small_dataframe(spark, grid, "a int, b int").withColumn(
        "cuts", find_range_index(frozenset(bounds), "a", "b")
    )
    assert_rows_equal(
        indexed_df, [(*point, bisect.bisect_right(bounds, point)) for point in grid]
    )


def test_range_bounds_split_only_bursts(spark):
    steady_df = spark.range(60_000).selectExpr(
        "id % 3 AS key", "timestamp_seconds(1000 + 60 * id) AS time"
    )
    burst_df = spark.range(30_000).selectExpr(
        "0L AS key", "timestamp_micros(id) AS time"
    )
    assert not sample_range_bounds(
        steady_df, ["key"], "time"
    ) and not sample_range_bounds(steady_df.limit(0), ["key"], "time")
    bounds = [
        0,
        *sorted(
            micros
            for [micros] in sample_range_bounds(
                steady_df.union(burst_df), ["key"], "time"
            )
        ),
        30_000,
    ]
    assert all(0 < end - start < 300 for start, end in itertools.pairwise(bounds))


def test_with_adjacent_rows(spark, points, cuts):
    result_df = series.with_adjacent_rows(
        create_small_dataframe(spark, points, SERIES_SCHEMA),
        ["key"],
        "time",
        ["id"],
        ["id"],
        cuts,
    )
    expected = []
    for group in group_by_key(points):
        ids = [point[2] for point in group]
        expected += zip(ids, [None, *ids], [*ids[1:], None])
    assert_rows_equal(
        result_df.selectExpr("id", "previous.id AS before", "next.id AS after"),
        expected,
    )


def test_with_row_number(spark, points, cuts):
    result_df = series.with_row_number(
        create_small_dataframe(spark, points, SERIES_SCHEMA),
        ["key"],
        "time",
        "position",
        ["id"],
        cuts,
    )
    assert_rows_equal(
        result_df,
        [
            (*point, row_number)
            for group in group_by_key(points)
            for row_number, point in enumerate(group, 1)
        ],
    )


def test_collapse_runs(spark, points, cuts):
    runs_df = series.collapse_runs(
        create_small_dataframe(spark, points, SERIES_SCHEMA),
        ["key"],
        "time",
        ["value"],
        ["id"],
        cuts,
    )
    expected = []
    for group in group_by_key(points):
        for run_number, (value, run_points) in enumerate(
            itertools.groupby(group, key=lambda point: point[3]), 1
        ):
            run = list(run_points)
            expected.append(
                (run[0][0], value, run[0][1], run[-1][1], len(run), run_number)
            )
    assert_rows_equal(
        series.with_row_number(runs_df, ["key"], "started_at", "number", ["id"]).drop(
            "id"
        ),
        expected,
    )


def test_as_of_join(spark, points, cuts):
    offsets = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(minutes=7),
        timedelta(days=-2),
    ]
    probes = [
        (key, time + offset) for key, time, *_ in points[::3] for offset in offsets
    ] + [(9, at()), (1, None)]

    def get_latest_as_of(key, as_of):
        candidates = [
            (time, value or 0)
            for k, time, _, value in points
            if key and as_of and k == key and time <= as_of
        ]
        time, value = max(candidates, default=(None, None))
        return time, value or None

    history_df = create_small_dataframe(spark, points, SERIES_SCHEMA).drop("id")
    probe_rows = [(*probe, index % 50 or None) for index, probe in enumerate(probes)]
    probes_df = create_small_dataframe(
        spark, probe_rows, "key int, asked timestamp, id int"
    )
    joined_df = series.as_of_join(
        probes_df, history_df, ["key"], "asked", "time", tie_break=["id"], cuts=cuts
    )
    assert_rows_equal(
        joined_df.select("key", "asked", "found.*"),
        [(*probe, *get_latest_as_of(*probe)) for probe in probes],
    )


@pytest.mark.parametrize("hours", [1, 3])
def test_rolling_statistics(spark, points, hours, cuts):
    readings = [(key, time, index % 17 / 4) for key, time, index, _ in points]
    expected = []
    for key, end in {reading[:2] for reading in readings}:
        window_values = [
            value
            for k, time, value in readings
            if k == key and end - timedelta(hours=hours) < time <= end
        ]
        expected.append(
            (
                key,
                end,
                len(window_values),
                min(window_values),
                max(window_values),
                fmean(window_values),
            )
        )
    df = create_small_dataframe(
        spark, readings, "key int, time timestamp, value double"
    )
    assert_rows_equal(
        series.rolling_statistics(df, ["key"], "time", "value", hours, cuts), expected
    )


@pytest.mark.parametrize("busiest", [1, 10])
def test_hot_key_broadcast_join_matches_hot_and_cold_keys(spark, points, busiest):
    df = create_small_dataframe(spark, points, SERIES_SCHEMA)
    counts_df = df.filter("key < 3").groupBy("key").agg(count("*").alias("rows"))
    joined_df = join_with_hot_key_broadcast(
        df, counts_df, ["key"], weight="rows", busiest=busiest
    )
    assert_rows_equal(
        joined_df, [(*point, {1: 400, 2: 40}.get(point[0])) for point in points]
    )


@pytest.mark.parametrize("copies", [1, 500])
def test_get_latest_distinct_ignores_duplicates(spark, copies):
    rows = [
        (ingested_at, 1.0, 2.0, None, None, None)
        for ingested_at in ("d", "c", "b", "a", None)
    ]
    latest_df = get_latest_distinct(
        create_small_dataframe(spark, rows + rows[:1] * copies, PROCESSED_SCHEMA), 3
    )
    assert_rows_equal(latest_df, [(rank, *row) for rank, row in enumerate(rows[:3], 1)])
