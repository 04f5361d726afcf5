"""Tests for Hilbert curve ordering, shard balance, and min/max file skipping."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, floor, format_string, lit

from obslake.llm import queries
from obslake.llm.sharding import assign_shards, hilbert_index, write_shards
from obslake.sources.tables import create_small_dataframe
from tests.llm.corpus import stored, add_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows


def assert_shards_contiguous_on_curve(rows: list[dict]) -> None:
    sorted_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert [row["curve_index"] for row in sorted_rows] == sorted(
        row["curve_index"] for row in rows
    )
    for _, shard_rows in itertools.groupby(sorted_rows, lambda row: row["shard"]):
        slots = [row["slot"] for row in shard_rows]
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (4, 3)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_document_shards_query_balances_row_counts(spark, corpus):
    result = queries.document_shards(spark, corpus).toArrow()
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in stored(corpus, "documents").to_pylist()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        result.select(["doc_id", "size", "text_crc32", "law", "grown_shard"]), expected
    )
    counts = np.bincount(result["shard"].to_numpy(), minlength=16)
    assert len(counts) == 16 and np.ptp(counts) <= 1
    assert_shards_contiguous_on_curve(result.to_pylist())


@pytest.mark.parametrize("by_bytes", [False, True])
def test_assign_shards_handles_skew_duplicates_and_nulls(
    spark, small_partitions, by_bytes
):
    rows = [(doc_id, "x" * (doc_id % 40), "hot", 1.0) for doc_id in range(300)]
    rows += (
        [(7, "again", "hot", 1.0)] * 400
        + [(None, None, None, None)] * 3
        + [(1, "", "é", float("nan"))]
    )
    documents = add_conflicting_columns(
        create_small_dataframe(
            spark, rows, "doc_id bigint, text string, source string, year double"
        )
    )
    sharded_df = assign_shards(documents, ["source", "year"], 7, by_bytes)
    result = sharded_df.toArrow().to_pylist()
    shard_sizes = Counter()
    for row in result:
        shard_sizes[row["shard"]] += len(row["text"] or "") + 1 if by_bytes else 1
    assert len(result) == len(rows) and {row["key"] for row in result} == {"extra"}
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 7) < (40 if by_bytes else 1)
        for shard in range(7)
    )
    assert_shards_contiguous_on_curve(result)
    resharded_df = assign_shards(
        documents.repartition(5), ["source", "year"], 7, by_bytes
    )
    assert_rows_equal(
        resharded_df.select("doc_id", "shard", "slot"),
        collect_sorted_rows(sharded_df.select("doc_id", "shard", "slot")),
    )


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    grid_df = spark.range(64 * 64).select(
        col("id").alias("doc_id"),
        lit("text").alias("text"),
        exp(col("id") % 64).alias("skewed"),
        format_string("site-%02d", floor(col("id") / 64)).alias("site"),
    )
    dimensions = ["skewed", "site"]
    file_stats = write_shards(
        assign_shards(grid_df, dimensions, 16), dimensions, str(tmp_path / "shards")
    ).collect()
    assert sorted((stats.shard, stats.rows) for stats in file_stats) == [
        (shard, 256) for shard in range(16)
    ]
    for column, value in (("skewed", np.exp(20.5)), ("site", "site-40")):
        assert (
            sum(
                stats["min"][column] <= value <= stats["max"][column]
                for stats in file_stats
            )
            == 4
        )
