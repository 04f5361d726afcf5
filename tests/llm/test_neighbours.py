"""Tests for nearest-neighbour search against brute force, and the cost/accuracy trade-off of relaxation."""

import math

import numpy as np
import pytest

from obslake.llm import neighbours, queries
from obslake.llm.neighbours import RELAXATION, find_nearest_neighbours, compute_recall
from obslake.llm.vantage_tree import VantageTree
from obslake.sources.tables import create_small_dataframe
from tests.llm.corpus import stored, add_conflicting_columns
from tests.support import assert_rows_equal

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def make_vectors_df(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_knn(vectors: dict, k: int = 10) -> list[tuple]:
    valid_vectors = {
        vec_id: v
        for vec_id, v in vectors.items()
        if v and None not in v and all(map(math.isfinite, v)) and any(v)
    }
    rows = []
    for query_id in (vec_id for vec_id in valid_vectors if vec_id % 100 == 0):
        ranked = sorted(
            (math.dist(valid_vectors[query_id], vector), vec_id)
            for vec_id, vector in valid_vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def test_nearest_embeddings_query_has_high_recall(spark, corpus):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in stored(corpus, "embeddings").to_pylist()
    }
    result_df = queries.nearest_embeddings(spark, corpus)
    expected = brute_force_knn(vectors)
    assert (
        compute_recall(
            result_df, create_small_dataframe(spark, expected, RESULT_SCHEMA)
        )
        >= 0.95
    )
    rows = result_df.collect()
    assert sorted(row[:2] for row in rows) == [row[:2] for row in expected]
    assert all(
        row.score
        == pytest.approx(math.dist(vectors[row.query_id], vectors[row.vec_id]), 1e-12)
        for row in rows
    )


def test_unrelaxed_search_is_exact_with_ties_and_duplicates(spark):
    points = np.random.default_rng(2).integers(1, 12, (9000, 3)).astype(float)
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, enumerate((points + 1e7).tolist()))
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), relaxation=1
    )
    assert_rows_equal(result_df, brute_force_knn(dict(enumerate(points.tolist()))))


def test_search_is_exact_with_shards_smaller_than_k_and_many_blocks(spark):
    vectors = dict(
        zip(range(0, 6000, 50), np.random.default_rng(3).normal(size=(120, 4)).tolist())
    )
    vectors_df = make_vectors_df(spark, vectors.items())
    assert_rows_equal(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 100 = 0"), shard_values=80
        ),
        brute_force_knn(vectors),
    )


def test_search_prunes_distant_shards_and_returns_only_closer_candidates(
    spark, monkeypatch
):
    original_search = neighbours._search
    row_counts = []

    def search_spy(*args):
        result_df = original_search(*args)
        row_counts.append((args[-1].count(), result_df.count()))
        return result_df

    monkeypatch.setattr(neighbours, "_search", search_spy)
    vectors = dict(
        enumerate(np.random.default_rng(5).normal(size=(12_800, 3)).tolist())
    )
    n_queries = 128
    vectors_df = make_vectors_df(spark, vectors.items())
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 100 = 0"),
        relaxation=1,
        shard_values=600,
    )
    assert_rows_equal(result_df, brute_force_knn(vectors))
    (first_pass_probes, _), (second_pass_probes, second_pass_candidates) = row_counts
    assert (
        first_pass_probes == n_queries and second_pass_probes < 10 * n_queries
    ), "of more than 64 shards"
    assert second_pass_candidates < 20 * n_queries


def test_handles_mixed_dimensions_and_outlier_queries(spark):
    rng = np.random.default_rng(6)
    vectors_2d = dict(enumerate(rng.normal(size=(1500, 2)).tolist()))
    vectors_5d = dict(enumerate(rng.normal(size=(1500, 5)).tolist(), 2000))
    outlier = {-100: [1e6, -1e6]}
    vectors_df = make_vectors_df(spark, (vectors_2d | vectors_5d).items())
    queries_df = vectors_df.filter("vec_id % 100 = 0").union(
        make_vectors_df(spark, outlier.items())
    )
    assert_rows_equal(
        find_nearest_neighbours(vectors_df, queries_df, relaxation=1),
        brute_force_knn(outlier | vectors_2d) + brute_force_knn(vectors_5d),
    )


def test_relaxation_reduces_comparisons_with_bounded_error():
    points = np.random.default_rng(4).normal(size=(30_000, 6))
    ids = np.arange(30_000)
    results, comparison_ratios = {}, []
    for factor in (1, RELAXATION, 8):
        tree = VantageTree(ids, points)
        results[factor] = tree.search(ids[:200], points[:200], 10, factor)
        comparison_ratios.append(tree.comparisons / (200 * len(points)))
        assert (results[factor][1] <= factor * results[1][1]).all()
    assert 0.5 > comparison_ratios[0] > comparison_ratios[1] > comparison_ratios[2]
    assert (
        np.mean([np.isin(*pair) for pair in zip(results[1][0], results[RELAXATION][0])])
        >= 0.9
    )


def test_handles_edge_case_rows_and_rejects_invalid_relaxation(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [9.0, 9.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = add_conflicting_columns(
        make_vectors_df(spark, [*rows, (2, [1.0]), (3, None)])
    )
    assert_rows_equal(
        find_nearest_neighbours(vectors_df, vectors_df),
        [(0, 1, 1, 5.0), (1, 1, 0, 5.0)],
    )
    with pytest.raises(ValueError, match="at least 1"):
        find_nearest_neighbours(vectors_df, vectors_df, relaxation=0.5)
