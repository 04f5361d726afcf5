"""Compare spatial operators with brute-force results in dense clusters, at the poles and across the antimeridian."""

import random
from collections import defaultdict

import numpy as np
import pytest

from obslake.operators import spatial
from obslake.operators.components import connected_components
from obslake.operators.medians import compute_neighbour_medians
from obslake.sources.tables import create_small_dataframe
from tests.support import assert_rows_equal, collect_sorted_rows

POINTS_SCHEMA = "latitude double, longitude double"


def generate_points_around(
    rng, count, latitude, longitude, spread_degrees, longitude_scale=1
):
    return [
        (
            float(
                np.clip(
                    latitude + rng.uniform(-spread_degrees, spread_degrees), -90, 90
                )
            ),
            (
                longitude
                + longitude_scale * rng.uniform(-spread_degrees, spread_degrees)
                + 180
            )
            % 360
            - 180,
        )
        for _ in range(count)
    ]


def generate_global_points(seed):
    """Generate sparse clusters at edge-case locations and two dense cluster pairs, just under and over 25 km apart."""
    rng = random.Random(seed)
    sparse_clusters = [
        (80, 50, 10, 1.2),
        (60, -20, 180, 0.8),
        (50, 89.5, 0, 0.49, 360),
        (30, -89.7, 0, 0.29, 600),
    ]
    dense_clusters = [
        (150, 0, 40, 0.003),
        (150, 0.2304, 40, 0.003),
        (150, 0, 60, 0.003),
        (150, 0.2310, 60, 0.003),
    ]
    return [
        point
        for cluster in sparse_clusters + dense_clusters
        for point in generate_points_around(rng, *cluster)
    ]


def compute_distances_km(points, other_points):
    """Return pairwise great-circle distances in kilometres, computed from chord lengths between unit vectors."""
    a, b = (
        np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
        )
        for lat, lon in (np.radians(points).T, np.radians(other_points).T)
    )
    return (
        2 * 6371 * np.arcsin(np.minimum(np.linalg.norm(a[:, None] - b, axis=2) / 2, 1))
    )


def group_by_cluster(assignments):
    clusters = defaultdict(set)
    for member, label in assignments:
        clusters[label].add(member)
    return {frozenset(cluster) for cluster in clusters.values()}


def label_connected_components(adjacency):
    """Label each node of an adjacency matrix with the smallest node index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, min_labels)
    return labels.tolist()


def test_find_nearest_site(spark):
    sites = generate_global_points(1)
    probes = generate_global_points(2)
    distances = compute_distances_km(probes, sites)
    expected = [
        (*probe, float(km.min()), *sites[km.argmin()])
        for probe, km in zip(probes, distances)
        if km.min() <= 25
    ]
    assert 0 < len(expected) < len(probes)
    dfs = (
        create_small_dataframe(spark, points, POINTS_SCHEMA)
        for points in (probes, sites)
    )
    assert_rows_equal(
        spatial.find_nearest_site(*dfs, km=25, probes_per_lane=40), expected
    )


@pytest.mark.parametrize("step", [None, "hour"])
def test_with_connected_component(spark, step):
    locations = generate_global_points(3)
    hours = np.random.default_rng(3).choice([0, 1, 2, 4], len(locations))
    adjacency = compute_distances_km(locations, locations) <= 25
    if step:
        adjacency &= abs(hours[:, None] - hours) <= 1
    rows = [
        (*location, int(hour), index)
        for index, (location, hour) in enumerate(zip(locations, hours))
    ]
    points_df = spatial.with_clique(
        create_small_dataframe(spark, rows, f"{POINTS_SCHEMA}, hour bigint, id int"),
        25,
        step,
    )
    components_df = spatial.with_connected_component(
        points_df.select("clique").distinct(), points_df, 25, step
    )
    actual = group_by_cluster(
        collect_sorted_rows(
            points_df.join(components_df, "clique").select("id", "group")
        )
    )
    assert actual == group_by_cluster(enumerate(label_connected_components(adjacency)))
    assert step or sorted(map(len, actual))[-3:] == [150, 150, 300]


@pytest.mark.parametrize("block_size", [16, 1_024])
def test_compute_neighbour_medians(spark, block_size):
    locations = generate_global_points(4)
    rng = np.random.default_rng(4)
    days = rng.integers(2, size=len(locations))
    values = np.where(
        rng.random(len(locations)) < 1 / 3, 0.9, rng.random(len(locations))
    )
    is_neighbour = (
        (compute_distances_km(locations, locations) <= 25)
        & (days[:, None] == days)
        & ~np.eye(len(locations), dtype=bool)
    )
    rows = [
        (*location, int(day), float(value))
        for location, day, value in zip(locations, days, values)
    ]
    expected = [
        (*row, int(mask.sum()), float(np.median(values[mask])))
        for row, mask in zip(rows, is_neighbour)
        if mask.any()
    ]
    points_df = create_small_dataframe(
        spark, rows, f"{POINTS_SCHEMA}, day int, level double"
    )
    assert_rows_equal(
        compute_neighbour_medians(
            points_df, "level", 25, on=["day"], block_size=block_size
        ),
        expected,
    )


def test_grid_points_within(spark):
    locations = generate_global_points(5)[:220:4] + [
        (90.0, 0.0),
        (0.0, 180.0),
        (0.5, 0.5),
    ]
    grid = [
        (float(latitude), float(longitude))
        for latitude in range(-90, 91)
        for longitude in range(-180, 180)
    ]
    expected = [
        (*location, *grid[index])
        for location in locations
        for index in np.flatnonzero(compute_distances_km([location], grid) <= 70)
    ]
    result_df = spatial.grid_points_within(
        create_small_dataframe(spark, locations, POINTS_SCHEMA), km=70, spacing=1.0
    )
    assert_rows_equal(result_df.drop("distance_km"), expected)


def test_connected_components_merges_long_chains_across_small_chunks(spark):
    rng = random.Random(6)
    node_ids = [f"{number:x}" for number in rng.sample(range(10**6), 700)]
    chain = node_ids[:400]
    ring = node_ids[400:500]
    star = node_ids[500:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *((star[0], leaf) for leaf in star),
    ]
    edges_df = create_small_dataframe(
        spark, rng.sample(edges * 2, 2 * len(edges)), "left string, right string"
    )
    actual = group_by_cluster(
        collect_sorted_rows(connected_components(edges_df, edges_per_chunk=100))
    )
    assert actual == {frozenset(chain), frozenset(ring), frozenset(star)}
