"""Tests for source mixing: targets against a reference implementation, and systematic sampling guarantees."""

import math
import re
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql.functions import col, when

from obslake.llm import queries
from obslake.llm.mixing import mix_sources, weights_by_name, plan_mix
from obslake.llm.ordering import with_prefix_sum
from obslake.sources import scratch
from obslake.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    collect_by_id,
    split_on_ascii_whitespace,
    stored,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def compute_redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining, uncapped = sum(sizes.values()) - sum(capped.values()), [
            source for source in sizes if source not in capped
        ]
        targets = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped
        capped |= over_cap


def test_source_mix_query_approximates_each_target(spark, corpus):
    results_by_id = collect_by_id(queries.source_mix(spark, corpus))
    rows_by_source = defaultdict(list)
    for row in stored(corpus, "documents").to_pylist():
        assert results_by_id[row["doc_id"]]["size"] == len(
            split_on_ascii_whitespace(row["text"])
        )
        rows_by_source[row["source"]].append(results_by_id.pop(row["doc_id"]))
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        rows, rate = rows_by_source[source], target / sizes[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert {row["copies"] for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row["taken"] for row in rows) - target) < max(
            row["size"] for row in rows
        )
    assert not results_by_id


def test_source_mix_runs_no_python_on_executors(spark, odd_corpus):
    with mock.patch.object(
        scratch, "_write_and_read", wraps=scratch._write_and_read
    ) as write_spy:
        step_dfs = [
            queries.source_mix(spark, odd_corpus),
            *(call.args[0] for call in write_spy.call_args_list),
        ]
    assert not any(
        re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(df))
        for df in step_dfs
    )


def test_sampling_depends_on_seed_not_partitioning(spark, small_partitions):
    documents = create_small_dataframe(
        spark,
        [(n, "word " * 5, "hot" if n % 4 else "cold") for n in range(400)],
        DOCUMENTS_SCHEMA,
    )
    weights = weights_by_name({"hot": 3, "cold": 2})

    def collect_copy_counts(df, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            plan_mix(df, weights, seed=seed).select("doc_id", "copies")
        )

    baseline = collect_copy_counts(documents, 1)
    assert (
        baseline
        == collect_copy_counts(documents.repartition(7), 1)
        != collect_copy_counts(documents, 2)
    )
    assert [
        sum(count for n, count in baseline if bool(n % 4) == is_hot)
        for is_hot in (True, False)
    ] == [240, 160]


def test_edge_case_rows_are_emitted_unchanged(spark):
    rows = [(1, "a b", "halved")] * 10 + [
        (None, "c d", None),
        (2, None, "wordless"),
        (3, "e f " * 5, "unlisted"),
    ]
    documents = add_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    )
    mixed_df = mix_sources(
        documents, weights_by_name({"halved": 1, None: 9, "wordless": 5}), volume=0.5
    )
    assert mixed_df.columns == documents.columns
    assert Counter(collect_sorted_rows(mixed_df.select("doc_id", "copies"))) == {
        (1, "extra"): 5,
        (None, "extra"): 3,
    }


def test_unreachable_volume_caps_every_source_at_max_copies(spark):
    documents = create_small_dataframe(
        spark, [(1, "a", "x"), (2, "b c", "y")], DOCUMENTS_SCHEMA
    )
    plan = plan_mix(documents, weights_by_name({}, default=1), volume=10, max_copies=2)
    assert_rows_equal(plan.select("target", "copies"), [(2.0, 2), (4.0, 2)])
    with pytest.raises(ValueError, match="not negative"):
        weights_by_name({"x": -1})


def test_prefix_sum_continues_across_range_partitions(spark, small_partitions):
    df = spark.range(500).withColumn("group", when(col("id") % 5 > 0, "large"))
    expected = [
        (n, sum(m for m in range(n) if bool(m % 5) == bool(n % 5))) for n in range(500)
    ]
    assert_rows_equal(
        with_prefix_sum(df, col("id"), ["id"], within=["group"]).drop("group"), expected
    )
