"""Tests for SimHash fingerprints, Hamming-distance pairs and near-duplicate groups against brute force."""

import numpy as np
import pytest
import xxhash

from obslake.llm import queries
from obslake.llm.hamming import find_similar_pairs
from obslake.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    with_fingerprint,
)
from obslake.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    split_on_ascii_whitespace,
    generate_text,
    stored,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def fingerprint(text: str | None) -> int:
    words = split_on_ascii_whitespace(text)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[start : start + 4]).encode(), seed=42).intdigest()
        for start in shingle_starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> list[tuple[int, int]]:
    within_distance = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    left, right = np.nonzero(within_distance & (fingerprints[:, None] < fingerprints))
    return sorted(zip(fingerprints[left].tolist(), fingerprints[right].tolist()))


def label_connected_components(edges) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[left] != labels[right] for left, right in edges):
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def generate_test_fingerprints() -> np.ndarray:
    """Return random fingerprints, variants 1 to 7 bits away, a chain, and a cluster that one tree maps to a single point."""
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2**64, 2500, np.uint64).tolist()
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, rng.integers(1, 8), replace=False))
        for _ in range(1500)
    ]
    chain = [(1 << length) - 1 for length in range(0, 65, 4)]
    cluster = [values[0] ^ int(f"{number:b}", 8) for number in range(1200)]
    variants = [value ^ mask for value, mask in zip(values, flip_masks)]
    return np.unique(np.array(values + variants + chain + cluster, np.uint64)).view(
        np.int64
    )


def test_near_duplicate_groups_query_matches_brute_force(spark, corpus):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in stored(corpus, "documents").to_pylist()
    }
    group_ids = label_connected_components(
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ]
    )
    expected = [
        (doc_id, f"{value:016x}", group_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, corpus), expected)


@pytest.mark.parametrize(
    ("max_distance", "trees", "shard_rows"),
    [(4, 3, 10**6), (4, 3, 150), (4, 1, 10**6), (6, 2, 900)],
)
def test_finds_all_pairs_across_partition_boundaries(
    spark, max_distance, trees, shard_rows
):
    fingerprints = generate_test_fingerprints()
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints.tolist()), "fingerprint bigint"
    )
    pairs = find_similar_pairs(
        fingerprints_df, max_distance, trees=trees, shard_rows=shard_rows
    ).toArrow()
    assert sorted(zip(*pairs.to_pydict().values())) == brute_force_close_pairs(
        fingerprints, max_distance
    )


def test_spanning_pairs_preserve_connected_components_with_fewer_rows(spark):
    fingerprints = generate_test_fingerprints()
    spanning_pairs = collect_sorted_rows(
        find_similar_pairs(
            create_small_dataframe(
                spark, zip(fingerprints.tolist()), "fingerprint bigint"
            ),
            4,
            spanning=True,
        )
    )
    all_pairs = brute_force_close_pairs(fingerprints, 4)
    assert (
        label_connected_components(spanning_pairs)
        == label_connected_components(all_pairs)
        and len(spanning_pairs) < len(all_pairs) / 10
    )


def test_long_text_is_fingerprinted_without_truncation(spark):
    text = generate_text(1, 140_000)
    assert with_fingerprint(
        make_documents_df(spark, [text])
    ).first().fingerprint % 2**64 == fingerprint(text)


def test_handles_duplicate_and_null_ids(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 400) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (6, text_a + " More."),
        (7, text_b),
        (7, text_c),
        (None, text_d),
    ]
    documents = add_conflicting_columns(
        create_small_dataframe(
            spark, [*rows, (9, ""), (8, None)], "doc_id bigint, text string"
        )
    )
    expected_groups = [
        (5, 5),
        (5, 5),
        (None, 5),
        (6, 5),
        (7, 7),
        (7, 7),
        (None, None),
        (9, 8),
        (8, 8),
    ]
    assert_rows_equal(
        group_near_duplicates(documents).drop("fingerprint"), expected_groups
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(5, text_a), (7, text_b), (7, text_c), (None, text_d), (8, None)],
    )
