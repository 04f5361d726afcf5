"""Test lattice probabilities against brute-force enumeration of segmentations, and word counts against SQL."""

import math
import os
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, reverse

from obslake.llm import queries
from obslake.llm.lattice import (
    EOS_PIECE,
    PieceModel,
    adapt_piece_model,
    load_vocabulary,
    with_lattice_score,
)
from obslake.llm.word_counts import add_one_scores, count_words, collect_frequent_words
from obslake.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    collect_by_id,
    split_on_ascii_whitespace,
    run_duckdb_sql,
    stored,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def probabilities(model):
    return dict(zip(model.pieces, np.exp(model.log_probabilities)))


def enumerate_segmentations(
    data: bytes, probabilities: dict
) -> list[tuple[list[bytes], float]]:
    if not data:
        return [([], 1.0)]
    return [
        ([data[:end], *rest], probabilities[data[:end]] * weight)
        for end in range(1, len(data) + 1)
        if data[:end] in probabilities
        for rest, weight in enumerate_segmentations(data[end:], probabilities)
    ]


def test_score_sums_over_all_segmentations(spark, model, probabilities):
    texts = [
        None,
        "",
        " \n",
        "The weather  THERE\tis the same",
        "Grüße 😀 日本",
        "\x00 ▁ </s>",
    ]
    scored_df = with_lattice_score(
        add_conflicting_columns(make_documents_df(spark, texts)), model
    )
    assert "Exchange" not in get_physical_plan(scored_df) and sum(
        probabilities.values()
    ) == pytest.approx(1)
    for doc_id, row in collect_by_id(scored_df).items():
        segmentations_per_word = [
            enumerate_segmentations(f" {word}".encode(), probabilities)
            for word in split_on_ascii_whitespace(texts[doc_id])
        ]
        expected = probabilities[EOS_PIECE] * math.prod(
            sum(weight for _, weight in segmentations)
            for segmentations in segmentations_per_word
        )
        assert row["score"] == pytest.approx(math.log10(expected))


def test_unigram_vocabulary_scores_are_used_as_log_probabilities(tmp_path):
    def serialize_piece(piece: str, probability: float, piece_type: int = 1) -> bytes:
        """Serialize a piece's text, score and type (2 = UNKNOWN) in SentencePiece's protobuf format."""
        text = piece.encode()
        fields = struct.pack(
            f"<BB{len(text)}sBfBB",
            0x0A,
            len(text),
            text,
            0x15,
            math.log(probability),
            0x18,
            piece_type,
        )
        return bytes([0x0A, len(fields)]) + fields

    # Synthetic vocabulary for this test.
    vocabulary = {"▁": 0.4, "a": 0.3, "▁a": 0.2, "aa": 0.1}
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        serialize_piece("<unk>", 1, piece_type=2)
        + b"".join(serialize_piece(*piece) for piece in vocabulary.items())
    )
    # EOS and the 249 non-whitespace bytes missing from the vocabulary each get the weight of the rarest piece.
    total_weight = 1 + 250 * 0.1
    expected = (
        0.4 * 0.3 * 0.3 / total_weight**3 + (0.2 * 0.3 + 0.4 * 0.1) / total_weight**2
    )
    assert load_vocabulary(str(model_path)).word_scores(pa.array(["aa"]))[
        0
    ] == pytest.approx(math.log(expected), abs=1e-5)


@pytest.mark.parametrize("length", [1, 127, 128, 129, 50_000])
def test_word_scores_are_exact_for_any_length(length):
    model = PieceModel({EOS_PIECE: 1, b" ": 3, b"a": 8, b"aa": 4})
    num_segmentations, next_count = 1, 1
    for _ in range(length):
        num_segmentations, next_count = next_count, num_segmentations + next_count
    # P("aa") = P("a") ** 2, so all segmentations are equally likely, and their count is a Fibonacci number.
    expected = math.log(3 / 16) + math.log(num_segmentations) - length * math.log(2)
    assert model.word_scores(pa.array(["a", "a" * length]))[1] == pytest.approx(
        expected
    )


def test_expected_piece_counts_are_weighted_over_all_segmentations(
    model, probabilities
):
    word_counts = {"there": 3, "naïve": 2, "a": 1}
    expected = Counter()
    for word, count in word_counts.items():
        segmentations = enumerate_segmentations(f" {word}".encode(), probabilities)
        for pieces, weight in segmentations:
            for piece in pieces:
                expected[piece] += count * weight / sum(w for _, w in segmentations)
    piece_counts = model.expected_uses(
        pa.array(list(word_counts)), np.array(list(word_counts.values()))
    )
    assert {
        piece: piece_count
        for piece, piece_count in zip(model.pieces, piece_counts)
        if piece_count
    } == pytest.approx(expected)


def test_adaptation_improves_held_out_score_and_preserves_vocabulary(
    spark, realistic_tables, model
):
    documents_df = queries.read(spark, realistic_tables, "documents")
    is_held_out = queries.held_out(7, 2)
    adapted_model = adapt_piece_model(model, count_words(documents_df, ~is_held_out))

    def sum_held_out_scores(df, piece_model) -> float:
        return (
            with_lattice_score(df.filter(is_held_out), piece_model)
            .select(F.sum("score"))
            .first()[0]
        )

    assert adapted_model.pieces == model.pieces
    reversed_df = documents_df.withColumn("text", reverse("text"))
    assert sum_held_out_scores(documents_df, adapted_model) > 0.8 * max(
        sum_held_out_scores(documents_df, model),
        sum_held_out_scores(reversed_df, adapted_model),
    )


def test_word_baseline_matches_reference_sql(spark, corpus):
    documents = stored(corpus, "documents")
    is_held_out = pa.array(
        [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in documents["doc_id"]],
        pa.bool_(),
    )
    folds = pa.table({"doc_id": documents["doc_id"], "held_out": is_held_out})
    expected = run_duckdb_sql(
        queries.load_reference_sql("add_one_scores"), documents=documents, folds=folds
    )
    scores_df = queries.language_model_scores(spark, corpus).filter(
        "score < 0 AND score > double('-inf')"
    )
    assert_rows_equal(
        scores_df.drop("score"), collect_sorted_rows(expected), tolerance=1e-5
    )


@pytest.mark.parametrize("frequent_words", [1, 100])
def test_duplicate_rows_count_twice_regardless_of_lookup_strategy(
    spark, frequent_words
):
    rows = [(1, "a B"), (1, "a B"), (None, "a new"), (2, None)]
    documents_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    )
    word_counts = count_words(documents_df, col("doc_id") > 0)
    scores_df = add_one_scores(
        documents_df,
        word_counts,
        frequent=collect_frequent_words(word_counts, frequent_words),
    )
    expected_duplicates = [(1, 3, 3, 7, math.log10(3 * 3 * 4 / 11**3))] * 2
    assert_rows_equal(
        scores_df,
        [
            *expected_duplicates,
            (None, 3, 2, 7, math.log10(3 * 4 / 11**3)),
            (2, 1, 1, 7, math.log10(4 / 11)),
        ],
    )


def test_long_frequent_word_keeps_lookup_table_small_and_scores_unchanged(spark, model):
    frequent_word = "é" * 5_000
    rare_word = "é" * 5_001
    documents_df = make_documents_df(
        spark,
        [
            f"{frequent_word} {frequent_word} a",
            f"{frequent_word} {rare_word} {frequent_word} a",
            None,
        ],
    )
    word_counts = count_words(documents_df)
    lookup_table = collect_frequent_words(word_counts)
    assert (
        lookup_table["trained"].to_pylist() == [4, 3, 2] and lookup_table.nbytes < 200
    )

    products = [(0, 4, 5 * 5 * 3 * 4), (1, 5, 5 * 2 * 5 * 3 * 4), (2, 1, 4)]
    expected = [
        (doc_id, num_tokens, num_tokens, 10, math.log10(product / 15**num_tokens))
        for doc_id, num_tokens, product in products
    ]
    assert_rows_equal(
        add_one_scores(documents_df, word_counts, frequent=lookup_table), expected
    )
    assert_rows_equal(
        with_lattice_score(documents_df, model, lookup_table),
        collect_sorted_rows(with_lattice_score(documents_df, model)),
    )
