"""Exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees.

Each node computes every fingerprint's distance ``d`` to a vantage point. Fingerprints with ``d > boundary`` go to the
outer branch, and those with ``d <= boundary + radius`` go to the inner branch. By the triangle inequality, ``d``
differs by at most ``radius`` for two fingerprints within ``radius`` of each other, so they share at least one branch.
The top levels of a tree partition the table into overlapping shards, and each task builds the subtree for its shard.

With a large radius, the branches overlap too much to prune effectively. The bits are therefore assigned round-robin
to several trees, each of which measures distance on its own bits only. Fingerprints that differ in at most ``k`` bits
differ in at most ``k // trees`` bits in some tree, so that is the radius. Every pair is verified on all 64 bits.
"""

import math
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from obslake.operators.components import EDGES_PER_CHUNK, contract_edges
from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_TREES = 3
SHARD_ROWS = 2_000_000
# Maximum sample size for fitting the routing trees. Affects shard balance, not results.
MAX_SAMPLE_ROWS = 2_000_000

_MIN_SHARDS = 8
_SAMPLE_PER_SHARD = 128
_LEAF_ROWS = 256
_TILE_ROWS = 1024
_VANTAGE_CANDIDATES = 8
# A node is split only if that reduces its comparisons to at most this fraction; otherwise it stays a leaf.
_MAX_SPLIT_COST_RATIO = 0.98


class _RoutingNode(NamedTuple):
    """An internal node with children at ``inner`` and ``inner + 1``, or a shard divided into ``blocks`` blocks."""

    mask: int
    vantage: int = 0
    boundary: int = 0
    inner: int = 0
    blocks: int = 0


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    spanning: bool = False,
    trees: int = NUM_TREES,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return the pairs ``left < right`` of ``fingerprint`` values that differ in at most ``max_distance`` bits.

    The values must be distinct and non-null. The input is read three times. With ``spanning``, each shard reduces its
    pairs to a spanning forest with the same connected components, which keeps the output linear for dense clusters.
    Each task holds at most roughly ``shard_rows`` fingerprints.
    """
    masks = [sum(1 << bit for bit in range(tree, 64, trees)) for tree in range(trees)]
    radius = max_distance // trees
    nodes = _fit_routing_trees(fingerprints, masks, radius, shard_rows)
    shards_df = fingerprints.select("fingerprint").mapInPandas(
        partial(_route_to_shards, nodes, trees, radius),
        "shard bigint, mask bigint, blocks bigint, fingerprint bigint",
    )
    # Hash-partition each shard into blocks and search every block pair, in case no vantage point could split the shard.
    block = pmod(xxhash64("fingerprint", "shard"), "blocks")
    other_block = col("other")
    paired_df = shards_df.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    ).where(block != other_block)
    tiles_df = paired_df.select(
        "shard",
        array_sort(array(block, other_block)).alias("tile"),
        "mask",
        "fingerprint",
    )

    def search_tile(tile: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(tile["fingerprint"].to_numpy()).view(np.uint64)
        leaves = _iter_leaves(
            points, tile["mask"].to_numpy().view(np.uint64)[0], radius
        )
        return _concat_pairs(
            (
                pairs
                for leaf in leaves
                for pairs in _find_pairs_in_leaf(leaf, max_distance)
            ),
            spanning,
        )

    return (
        tiles_df.groupBy("shard", "tile")
        .applyInPandas(search_tile, "left bigint, right bigint")
        .distinct()
    )


def _fit_routing_trees(
    fingerprints: DataFrame, masks: list[int], radius: int, shard_rows: int
) -> _RoutingNode:
    """Fit the routing trees on a sample and return their nodes as one array per field, with the roots first."""
    total_rows = max(fingerprints.count(), 1)
    shard_fraction = min(shard_rows / total_rows, 1 / _MIN_SHARDS)
    sample_size = min(math.ceil(_SAMPLE_PER_SHARD / shard_fraction), MAX_SAMPLE_ROWS)
    sample_df = fingerprints.select("fingerprint").where(
        pmod(xxhash64("fingerprint"), lit(total_rows)) < sample_size
    )
    sample = np.sort(
        sample_df.limit(MAX_SAMPLE_ROWS).toArrow()["fingerprint"].to_numpy()
    ).view(np.uint64)
    capacity = max(len(sample) * shard_fraction, 1)

    nodes = []
    queue = deque((np.uint64(mask), sample) for mask in masks)
    while queue:
        mask, points = queue.popleft()
        if len(points) > capacity and (split := _find_best_split(points, mask, radius)):
            vantage, boundary, inner, outer = split
            nodes.append(
                _RoutingNode(mask, vantage, boundary, inner=len(nodes) + len(queue) + 1)
            )
            queue += [(mask, inner), (mask, outer)]
        else:
            nodes.append(
                _RoutingNode(mask, blocks=max(math.ceil(2 * len(points) / capacity), 2))
            )
    return _RoutingNode(*np.array(nodes, np.uint64).T)


def _find_best_split(
    points: np.ndarray, mask: np.uint64, radius: int
) -> tuple[np.uint64, int, np.ndarray, np.ndarray] | None:
    """Return the first viable vantage point, its lowest-cost boundary and both branches, or ``None`` if none exists."""
    for vantage in points[:: math.ceil(len(points) / _VANTAGE_CANDIDATES)]:
        distances = np.bitwise_count((points ^ vantage) & mask)
        distance_cdf = np.cumsum(np.bincount(distances, minlength=65 + radius)) / len(
            points
        )
        cost_ratios = distance_cdf[radius:] ** 2 + (1 - distance_cdf[:65]) ** 2
        boundary = int(cost_ratios.argmin())
        if cost_ratios[boundary] <= _MAX_SPLIT_COST_RATIO:
            return (
                vantage,
                boundary,
                points[distances <= boundary + radius],
                points[distances > boundary],
            )
    return None


def _route_to_shards(
    nodes: _RoutingNode, trees: int, radius: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Route every fingerprint through each tree to its shards, following both branches where they overlap."""
    for batch in batches:
        points = np.tile(batch["fingerprint"].to_numpy().view(np.uint64), trees)
        node_ids = np.repeat(np.arange(trees, dtype=np.uint64), len(batch))
        while len(node_ids):
            is_shard = nodes.blocks[node_ids] > 0
            columns = {
                "shard": node_ids,
                "mask": nodes.mask[node_ids],
                "blocks": nodes.blocks[node_ids],
                "fingerprint": points,
            }
            yield pd.DataFrame(
                {
                    name: values[is_shard].view(np.int64)
                    for name, values in columns.items()
                }
            )
            distances = np.bitwise_count(
                (points ^ nodes.vantage[node_ids]) & nodes.mask[node_ids]
            )
            is_inner = ~is_shard & (distances <= nodes.boundary[node_ids] + radius)
            is_outer = ~is_shard & (distances > nodes.boundary[node_ids])
            points = np.concatenate([points[is_inner], points[is_outer]])
            node_ids = np.concatenate(
                [nodes.inner[node_ids[is_inner]], nodes.inner[node_ids[is_outer]] + 1]
            )


def _iter_leaves(
    points: np.ndarray, mask: np.uint64, radius: int
) -> Iterator[np.ndarray]:
    stack = [points]
    while stack:
        points = stack.pop()
        if len(points) > _LEAF_ROWS and (
            split := _find_best_split(points, mask, radius)
        ):
            stack += split[2:]
        else:
            yield points


def _find_pairs_in_leaf(leaf: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield the pairs within ``max_distance`` in a sorted leaf, comparing in tiles to bound memory use."""
    tiles = np.array_split(leaf, math.ceil(len(leaf) / _TILE_ROWS))
    for left_tile, right_tile in combinations_with_replacement(tiles, 2):
        matches = np.flatnonzero(
            np.bitwise_count(left_tile[:, None] ^ right_tile) <= max_distance
        )
        pairs = np.column_stack(
            [
                left_tile[matches // len(right_tile)],
                right_tile[matches % len(right_tile)],
            ]
        ).view(np.int64)
        yield pairs[pairs[:, 0] < pairs[:, 1]]


def _concat_pairs(pair_batches: Iterator[np.ndarray], spanning: bool) -> pd.DataFrame:
    buffer = [np.empty((0, 2), np.int64)]
    num_added = 0
    for pairs in filter(len, pair_batches):
        buffer.append(pairs)
        num_added += len(pairs)
        if spanning and num_added >= EDGES_PER_CHUNK:
            buffer = [_spanning_edges(np.concatenate(buffer))]
            num_added = 0
    pairs = np.concatenate(buffer)
    return pd.DataFrame(
        _spanning_edges(pairs) if spanning else pairs, columns=["left", "right"]
    )


def _spanning_edges(pairs: np.ndarray) -> np.ndarray:
    star_edges = contract_edges(
        pd.DataFrame(pairs, columns=["left", "right"])
    ).to_numpy()
    return np.sort(star_edges[star_edges[:, 0] != star_edges[:, 1]], axis=1)
