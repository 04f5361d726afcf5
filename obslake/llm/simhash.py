"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, row_number, struct

from obslake.llm.hamming import find_similar_pairs
from obslake.llm.ordering import build_row_key, temp_column_name, with_matching_key_type
from obslake.llm.texts import with_arrow_columns
from obslake.operators.components import connected_components
from obslake.operators.skew import join_with_hot_key_broadcast
from obslake.sources.scratch import materialize
from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

_SEED = 42
# Matches a chunk of text ending on a word boundary, small enough that its per-bit counts fit in a uint16.
_CHUNK_PATTERN = re.compile(rb".{1,100000}\S*", re.DOTALL)


def with_fingerprint(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a 64-bit ``fingerprint`` column: the bitwise strict majority of the XXH64 hashes of the text's shingles.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A shorter text forms a
    single shingle, and a text with no words has a fingerprint of zero.
    """
    return with_arrow_columns(
        documents, partial(_compute_fingerprints, shingle_words), "fingerprint bigint"
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Fingerprints within a Hamming distance of ``max_distance`` are connected. ``component_id`` is the smallest id in
    the connected component, and is null only if all of its ids are null. The search finds every matching pair.
    Fingerprints are deduplicated before the search, and the text is never shuffled.
    """
    members = _assign_groups(documents, shingle_words, max_distance)
    return members.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each :func:`group_near_duplicates` group, unchanged.

    Exact duplicates are reduced to one row. Different texts that share an id are treated as separate documents.
    """
    fingerprints = _materialize_fingerprints(documents, shingle_words)
    key_col = temp_column_name()
    rank_col = temp_column_name()
    keep_keys = _summarize_components(
        _cluster_fingerprints(fingerprints, max_distance)
    ).select(col("first.key").alias(key_col))
    ranked = with_matching_key_type(documents, build_row_key(), keep_keys, key_col)
    ranked = ranked.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(keep_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = _materialize_fingerprints(documents, shingle_words)
    labeled = _cluster_fingerprints(fingerprints, max_distance)
    grouped = join_with_hot_key_broadcast(
        labeled.drop("first"),
        _summarize_components(labeled),
        ["component"],
        "fingerprints",
    )
    group_lookup = materialize(grouped.select("fingerprint", "rows", "first"), "groups")
    return join_with_hot_key_broadcast(
        fingerprints, group_lookup, ["fingerprint"], "rows"
    )


def _materialize_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    keyed = documents.select(build_row_key().alias("key"), "text")
    return materialize(
        with_fingerprint(keyed, shingle_words).drop("text"), "fingerprints"
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its row count (``rows``), ``first`` row and ``component``."""
    sort_key = struct(
        col("key.doc_id").isNull().alias("anonymous"), "key.doc_id", "key"
    )
    distinct = fingerprints.groupBy("fingerprint").agg(
        count("*").alias("rows"), F.min(sort_key).alias("first")
    )
    distinct = materialize(distinct, "distinct")
    labels = connected_components(
        find_similar_pairs(distinct, max_distance, spanning=True)
    ).toDF("fingerprint", "component")
    labeled = distinct.join(labels, "fingerprint", "left")
    return materialize(
        labeled.withColumn("component", coalesce("component", "fingerprint")), "linked"
    )


def _summarize_components(labeled: DataFrame) -> DataFrame:
    return labeled.groupBy("component").agg(
        count("*").alias("fingerprints"), F.min("first").alias("first")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Iterator[tuple[int]]:
    for text in texts.cast(pa.large_binary()).to_pylist():
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        for shingles in _iter_shingles(text, shingle_words):
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)),
                np.uint64,
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            num_shingles += len(hashes)
        yield (np.packbits(2 * bit_counts > num_shingles).view(np.int64).item(),)


def _iter_shingles(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield the shingles of a text, one chunk at a time."""
    words, is_short = [], True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        is_short = is_short and len(words) < shingle_words
        yield zip(*(words[start:] for start in range(shingle_words)))
    if words and is_short:
        yield [words]
