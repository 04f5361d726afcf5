"""Tests for language identification and language proportions, using three synthetic languages and held-out data."""

import zlib

import pytest

from obslake.llm import queries
from obslake.llm.languages import identify_languages, fit_language_profiles
from obslake.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    stored,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

SYLLABLES = {
    "aa": "ka lo mi ne ru sa an er",
    "bb": "sch ung ei ter ach ne an er",
    "cc": "да ни ко ль ст ра",
}


def generate_language_text(language: str, num_words: int, seed: int = 99) -> str:
    return generate_text(seed, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (language, generate_language_text(language, 300, seed))
        for language in SYLLABLES
        for seed in range(5)
    ]
    return fit_language_profiles(
        create_small_dataframe(
            spark,
            [*rows, (None, "unlabelled"), ("aa", None)],
            "lang string, text string",
        )
    )


def test_accuracy_on_held_out_documents(spark, realistic_tables):
    predictions = collect_by_id(queries.document_languages(spark, realistic_tables))
    documents = stored(realistic_tables, "documents").to_pylist()
    is_correct = [
        predictions[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in documents
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert len(is_correct) > 250 and sum(is_correct) >= 0.98 * len(is_correct)


def test_every_document_gets_a_language_or_undetermined(spark, corpus):
    predictions = collect_by_id(queries.document_languages(spark, corpus))
    documents = stored(corpus, "documents").to_pylist()
    assert len(predictions) == len(documents)
    for row in documents:
        prediction = predictions[row["doc_id"]]
        assert prediction["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
        )
        assert (prediction["lang_pred"] != "und") == any(
            map(str.isalpha, row["text"] or "")
        )
        assert 0 <= prediction["score"] <= 1


def test_estimates_language_shares_for_mixed_and_monolingual_documents(spark, profiles):
    mixtures = [
        {"aa": 400},
        {"aa": 100, "bb": 300},
        {"aa": 200, "bb": 100, "cc": 30},
        {"aa": 100_000, "bb": 200_000},
    ]
    doc_segments = [
        {
            language: generate_language_text(language, num_words)
            for language, num_words in mixture.items()
        }
        for mixture in mixtures
    ]
    predictions = collect_by_id(
        identify_languages(
            make_documents_df(
                spark, [" ".join(segments.values()) for segments in doc_segments]
            ),
            profiles,
        )
    )
    for doc_id, segments in enumerate(doc_segments):
        total_bytes = sum(len(text.encode()) for text in segments.values())
        expected = {
            language: len(text.encode()) / total_bytes
            for language, text in segments.items()
        }
        assert {
            item["lang"]: item["share"] for item in predictions[doc_id]["languages"]
        } == pytest.approx(expected, abs=0.04)
        assert predictions[doc_id]["lang_pred"] == max(expected, key=expected.get)


def test_high_penalty_suppresses_minority_language(spark, profiles):
    documents_df = make_documents_df(
        spark,
        [f"{generate_language_text('aa', 500)} {generate_language_text('bb', 25)}"],
    )
    language_counts = [
        len(
            collect_by_id(identify_languages(documents_df, profiles, penalty))[0][
                "languages"
            ]
        )
        for penalty in (3, 300)
    ]
    assert language_counts == [2, 1]


def test_predictions_are_independent_of_partitioning(spark, profiles):
    documents_df = add_conflicting_columns(
        make_documents_df(
            spark, ["ne", "an er", None, generate_language_text("bb", 2), "42", "ne"]
        )
    )
    single_partition_df = identify_languages(documents_df.coalesce(1), profiles).select(
        "doc_id", "lang_pred", "score", "row"
    )
    assert "Exchange" not in get_physical_plan(single_partition_df)
    assert_rows_equal(
        identify_languages(documents_df.repartition(6), profiles).select(
            *single_partition_df.columns
        ),
        collect_sorted_rows(single_partition_df),
    )


def test_handles_empty_training_set_and_rejects_too_many_labels(spark):
    labelled_df = create_small_dataframe(
        spark, [("aa", "ka"), ("bb", "sch")], "lang string, text string"
    )
    untrained_result_df = identify_languages(
        labelled_df, fit_language_profiles(labelled_df.limit(0))
    )
    assert_rows_equal(
        untrained_result_df.select("lang_pred", "score"), [("und", 0)] * 2
    )
    with pytest.raises(ValueError, match="distinct values"):
        fit_language_profiles(labelled_df, max_languages=1)
