"""Nearest neighbour search by Euclidean distance, using one vantage-point tree per shard.

A tree built on a sample partitions the space into regions. Each region is one shard, or is salted into several if it
is dense. A query first searches one shard of its own region. Its k-th neighbour there gives an upper bound: the query
is then routed only to regions that could contain a closer vector, and their shards return only closer vectors.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_repeat,
    array_size,
    avg,
    broadcast,
    ceil,
    col,
    concat,
    count,
    explode,
    lit,
    nvl,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from obslake.llm.vantage_tree import Branch, VantageTree
from obslake.sources.scratch import materialize
from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

RELAXATION = 1.5
# Vector components per shard and per query block: 32 MB of doubles.
VALUES_PER_SHARD = 1 << 22
# Maximum number of components in the sample used to fit the regions. Every vector is then assigned to a region.
MAX_SAMPLE_VALUES = 1 << 23
# Bounds the size of the two broadcast tables, which hold one count per region.
MAX_REGIONS = 4096

_MIN_REGIONS = 16
_SAMPLE_PER_REGION = 64


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = RELAXATION,
    shard_values: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Return the ``k`` nearest ``vectors`` for each query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding`` columns. ``score`` is the exact distance in double precision, and
    ties are broken by the smaller id. A query never matches its own id or vectors of a different length. Rows with a
    null id are ignored, as are vectors that are null, all zero or contain a null or non-finite component. Duplicate
    ids are resolved by keeping the vector that sorts first.

    A region or branch is pruned when ``relaxation`` times its distance lower bound exceeds the current k-th distance.
    A value of 1 gives an exact search, and no score exceeds ``relaxation`` times the true score at its rank. Queries
    are processed in blocks. Shards and blocks hold at most about ``shard_values`` components, even if many vectors
    are identical.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    totals = vectors.select(count("embedding"), F.sum(array_size("embedding"))).first()
    n_rows, n_values = (total or 1 for total in totals)
    # Size the average region at half a shard, so only dense regions need more than one.
    width = math.ceil(n_values / n_rows)
    n_regions = max(math.ceil(2 * n_values / shard_values), _MIN_REGIONS)
    route = partial(
        _with_region,
        _fit_regions(_clean_vectors(vectors), n_rows, width, n_regions),
        width,
    )

    routed_vectors = materialize(route(_clean_vectors(vectors)), "vectors")
    shard_counts = _parts_per_region(
        routed_vectors, col("length"), 2 * n_values / n_regions, "shards"
    )
    sharded_vectors = routed_vectors.join(shard_counts, "region").withColumn(
        "shard", _assign_salt("shards")
    )
    search = partial(_search, sharded_vectors, k, relaxation, shard_values)

    seeded = (
        route(_clean_vectors(queries))
        .join(shard_counts, "region", "left")
        .withColumn("shard", _assign_salt("shards"))
    )
    seeded = materialize(seeded, "queries")
    unbounded = seeded.withColumns(
        {"last_id": lit(None).cast("long"), "last_score": lit(None).cast("double")}
    )
    initial_top_k = materialize(_select_top_k(search(unbounded), k), "neighbours")

    bounds = (
        initial_top_k.filter(col("rank") == k)
        .select("query_id", "vec_id", "score")
        .toDF("vec_id", "last_id", "last_score")
    )
    bounded = seeded.select(
        "vec_id", "embedding", "length", struct("region", "shard").alias("home")
    )
    probes = route(
        bounded.join(bounds, "vec_id", "left"), reach=col("last_score") / relaxation
    )
    probes = probes.join(shard_counts, "region").withColumn(
        "shard", _explode_salts("shards")
    )
    return _select_top_k(
        initial_top_k.drop("rank").union(
            search(probes.filter(struct("region", "shard") != col("home")))
        ),
        k,
    )


def compute_recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``found``, or 1 if there are none. Use it to tune relaxation."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.join(
        found.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return joined.select(nvl(avg(nvl("hit", lit(0))), lit(1.0))).first()[0]


def _fit_regions(vectors: DataFrame, n_rows: int, width: int, n_regions: int) -> Branch:
    """Build a tree on a deterministic pseudo-random sample and return its root. The leaves are the regions."""
    sample_size = max(
        min(
            min(n_regions, MAX_REGIONS) * _SAMPLE_PER_REGION, MAX_SAMPLE_VALUES // width
        ),
        1,
    )
    id_hash = xxhash64("vec_id")
    # Pre-filter so the sort and limit does not have to merge a full-size sample from every partition.
    prefiltered = vectors.filter(pmod(id_hash, lit(n_rows)) < sample_size).select(
        "vec_id", _resize_vector(width)
    )
    sample = prefiltered.orderBy(id_hash).limit(sample_size).toArrow()
    points = _to_matrix(sample["position"].combine_chunks(), width)
    return VantageTree(sample["vec_id"].to_numpy(), points, _SAMPLE_PER_REGION).root


def _resize_vector(width: int) -> Column:
    """Truncate or zero-pad the vector to ``width`` so one tree can route all lengths. Distances never increase."""
    padded = concat(
        col("embedding").cast("array<double>"),
        array_repeat(lit(0.0), width - col("length")),
    )
    return F.slice(padded, 1, width).alias("position")


def _with_region(
    root: Branch, width: int, vectors: DataFrame, reach: Column | None = None
) -> DataFrame:
    """Add each row's own ``region``, or emit one row per region within radius ``reach``. A null radius matches all."""
    columns = vectors.columns
    own_region_only = reach is None

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            radii = (
                None
                if own_region_only
                else batch["reach"].fill_null(math.nan).to_numpy()
            )
            for leaf, rows in root.leaves_near(
                _to_matrix(batch["position"], width), np.arange(len(batch)), radii
            ):
                yield batch.select(columns).take(rows).append_column(
                    "region", pa.repeat(leaf.start, len(rows))
                )

    resized = vectors.select(
        "*", _resize_vector(width), *([] if own_region_only else [reach.alias("reach")])
    )
    return resized.mapInArrow(
        route_batches, vectors.withColumn("region", lit(None).cast("long")).schema
    )


def _search(
    stored: DataFrame, k: int, relaxation: float, block_values: int, asked: DataFrame
) -> DataFrame:
    """Search the assigned shard of each query in ``asked``. Regions with no queries are not shuffled."""
    block_counts = _parts_per_region(
        asked, col("length") / col("shards"), block_values, "blocks"
    )
    stored = stored.join(block_counts, "region").withColumn(
        "block", _explode_salts("blocks")
    )
    asked = asked.join(block_counts, "region").withColumn(
        "block", _assign_salt("blocks")
    )

    def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, relaxation)

    keys = ("length", "region", "shard", "block")
    shard_groups = stored.select(*keys, "vec_id", "embedding").groupBy(*keys)
    block_groups = asked.select(
        *keys, "vec_id", "embedding", "last_id", "last_score"
    ).groupBy(*keys)
    return shard_groups.cogroup(block_groups).applyInArrow(
        search_group, "query_id bigint, vec_id bigint, score double"
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, relaxation: float
) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    bound_ids = block["last_id"].fill_null(0).to_numpy()
    bound_scores = block["last_score"].fill_null(math.nan).to_numpy()
    ids = np.zeros((len(block), 0), np.int64)
    distances = np.zeros((len(block), 0))
    if len(shard) and len(block):
        length = shard["length"][0].as_py()
        points, queries = (
            _to_matrix(table["embedding"].combine_chunks(), length)
            for table in (shard, block)
        )
        # Ties go to the smaller id, so among identical vectors only the first k, excluding the query itself, can match.
        tree = VantageTree(
            *_limit_duplicate_points(shard["vec_id"].to_numpy(), points, k + 1)
        )
        ids, distances = tree.search(
            query_ids, queries, k, relaxation, (bound_ids, bound_scores)
        )
    is_placeholder = np.isnan(distances) | (ids == bound_ids[:, None]) & (
        distances == bound_scores[:, None]
    )
    rows, cols = np.nonzero(~is_placeholder)
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": ids[rows, cols],
            "score": distances[rows, cols],
        }
    )


def _limit_duplicate_points(
    ids: np.ndarray, points: np.ndarray, copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most ``copies`` occurrences of each distinct point, choosing those with the smallest ids."""
    groups = np.unique_inverse(
        points.view(f"V{points[0].nbytes}").ravel()
    ).inverse_indices
    order = np.lexsort((ids, groups))
    keep_indices = order[
        np.arange(len(ids)) - np.searchsorted(groups[order], groups[order]) < copies
    ]
    return ids[keep_indices], points[keep_indices]


def _select_top_k(found: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.ListArray, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, length)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by id. NaN sorts above infinity, so checking the maximum catches both."""
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    is_finite = (min_value > -math.inf) & (max_value < math.inf)
    valid = vectors.filter(
        col("vec_id").isNotNull()
        & has_no_nulls
        & is_finite
        & ((min_value != 0) | (max_value != 0))
    )
    deduped = valid.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    return deduped.withColumn("length", size("embedding"))


def _parts_per_region(
    df: DataFrame, values_per_row: Column, values_per_part: float, name: str
) -> DataFrame:
    return broadcast(
        df.groupBy("region").agg(
            ceil(F.sum(values_per_row) / values_per_part).alias(name)
        )
    )


def _assign_salt(parts: str) -> Column:
    """Hash ``vec_id`` to a salt. The column name is hashed too, so one shard's queries spread over all its blocks."""
    return pmod(xxhash64("vec_id", lit(parts)), parts)


def _explode_salts(parts: str) -> Column:
    return explode(sequence(lit(0), col(parts) - 1))
