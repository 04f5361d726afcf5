"""Tests for detecting benchmark contamination and its offsets in the original text. Benchmark items are synthetic."""

import random

import pytest

from obslake.llm import queries
from obslake.llm.decontamination import drop_contaminated, find_contamination
from obslake.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    run_duckdb_sql,
    stored,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows


def items(spark, *rows):
    return create_small_dataframe(spark, rows, "item_id bigint, text string")


def test_query_matches_reference_sql(spark, corpus):
    views = {name: stored(corpus, name) for name in ("documents", "benchmark")}
    expected = run_duckdb_sql(
        queries.load_reference_sql("benchmark_contamination"), **views
    )
    assert_rows_equal(
        queries.benchmark_contamination(spark, corpus), collect_sorted_rows(expected)
    )


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Préface -- WHAT is,\n the   capital?? And: Füssen! Füssenburg."
    benchmark_df = create_small_dataframe(
        spark,
        [("q1", "What is the capital", "füssen")],
        "item_id string, q string, a string",
    )
    [result] = collect_by_id(
        find_contamination(
            make_documents_df(spark, [text]), benchmark_df, item_columns=["q", "a"]
        )
    ).values()
    assert [text[span["start"] : span["end"]] for span in result["spans"]] == [
        "WHAT is,\n the   capital",
        "Füssen",
    ]
    assert (result["n_words"], result["n_hit"], result["item_ids"]) == (9, 5, ["q1"])


@pytest.mark.parametrize("max_bytes", [10**6, 3000])
def test_finds_overlapping_ngrams_in_single_or_multiple_scans(spark, max_bytes):
    rng = random.Random(1)
    documents_df = make_documents_df(
        spark,
        [" ".join(rng.choices(["a", "ab"], k=rng.randint(0, 200))) for _ in range(40)],
    )
    benchmark_df = items(
        spark, *((i, "-".join(rng.choices(["A", "AB"], k=i))) for i in range(7, 15))
    )
    views = {"documents": documents_df.toArrow(), "benchmark": benchmark_df.toArrow()}
    expected = run_duckdb_sql(
        queries.load_reference_sql("benchmark_contamination"), **views
    ).select(range(4))
    result_df = find_contamination(documents_df, benchmark_df, max_bytes=max_bytes)
    assert_rows_equal(
        result_df.selectExpr("doc_id", "n_words", "n_hit", "size(item_ids)"),
        collect_sorted_rows(expected),
    )


@pytest.mark.parametrize("window_words", [1, 2, 3, 10, 13])
def test_matches_full_ngrams_at_any_offset_but_not_shorter_ones(spark, window_words):
    words = [f"w{i}" for i in range(40)]
    ngrams = [
        words[start : start + length]
        for start in range(40)
        for length in (window_words - 1, window_words)
    ]
    texts = [
        " ".join([*padding, *ngram, *padding])
        for ngram in ngrams
        for padding in ([], ["other"])
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts),
        items(spark, (1, " ".join(words))),
        ["text"],
        window_words,
    )
    expected_hits = [
        window_words if len(ngram) == window_words else 0
        for ngram in ngrams
        for _ in range(2)
    ]
    assert_rows_equal(
        result_df.select("doc_id", "n_hit"), list(enumerate(expected_hits))
    )


def test_large_benchmark_uses_single_scan(spark):
    questions = [
        f"Which of the following is {generate_text(seed, 70)}" for seed in range(4000)
    ]
    documents_df = make_documents_df(
        spark,
        [
            questions[-1],
            "Which of the following is no question of any benchmark at all?",
        ],
    )
    result_df = find_contamination(documents_df, items(spark, *enumerate(questions)))
    assert not result_df.inputFiles(), "no copy of the documents was stored"
    assert [
        (row["n_hit"], row["item_ids"])
        for _, row in sorted(collect_by_id(result_df).items())
    ] == [(75, ["3999"]), (0, [])]


def test_preserves_clean_rows_without_shuffle(spark):
    rows = [(1, "clean"), (1, "clean"), (None, None), (2, "the secret answer")]
    documents_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    )
    clean_df = drop_contaminated(
        documents_df, items(spark, (1, "Secret answer."), (1, "Secret answer."))
    )
    assert (
        clean_df.columns == documents_df.columns
        and "Exchange" not in get_physical_plan(clean_df)
    )
    assert_rows_equal(
        clean_df.select("doc_id", "n_hit"),
        [(1, "extra"), (1, "extra"), (None, "extra")],
    )
    empty_benchmark_result_df = find_contamination(documents_df, items(spark))
    assert_rows_equal(
        empty_benchmark_result_df.select("n_words", "n_hit"),
        [(1, 0), (1, 0), (0, 0), (3, 0)],
    )
