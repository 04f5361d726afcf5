"""Tests for the additive model on known functions and the quality classifier on held-out labels. Spam is synthetic."""

import zlib

import numpy as np
import pytest

from obslake.llm import queries
from obslake.llm.additive import fit_additive_model
from obslake.llm.quality import drop_low_quality, fit_quality_model, with_quality_score
from obslake.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    stored,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, quality int")


@pytest.mark.parametrize(("pairs", "least", "most"), [(0, 0.6, 0.8), (1, 0.95, 1.0)])
def test_additive_model_learns_main_effect_and_pairwise_interaction(pairs, least, most):
    features = np.random.default_rng(0).uniform(-1, 1, (8000, 5))
    labels = (np.abs(features[:, 0]) < 0.5) & (features[:, 1] * features[:, 3] > 0)
    model = fit_additive_model(features[:6000], labels[:6000].astype(int), pairs=pairs)
    assert (
        least
        <= np.mean((model.predict(features[6000:]) > 0.5) == labels[6000:])
        <= most
    )
    assert [term for term in model.tables if len(term) == 2] == [(1, 3)] * pairs


def test_classifier_predicts_held_out_labels(spark, realistic_tables):
    results_by_id = collect_by_id(queries.quality_scores(spark, realistic_tables))
    held_out_rows = [
        row
        for row in stored(realistic_tables, "labels").to_pylist()
        if results_by_id[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    results_by_id[row["doc_id"]]["predicted"] == label
                    for row in held_out_rows
                    if row["quality"] == label
                ]
            )
            > 0.9
        )


def test_quality_query_scores_every_document(spark, corpus):
    results_by_id = collect_by_id(queries.quality_scores(spark, corpus))
    assert sorted(results_by_id) == stored(corpus, "documents")["doc_id"].to_pylist()
    for doc_id, row in results_by_id.items():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)


def test_held_out_labels_are_excluded_from_training(spark):
    documents = make_documents_df(
        spark, [generate_text(seed, 20) for seed in range(40)]
    )
    labels = make_labels_df(
        spark,
        [(doc_id, 0) for doc_id in range(40) if zlib.crc32(b"%d" % doc_id) % 5 == 0],
    )
    assert_rows_equal(
        with_quality_score(
            documents, queries.train_quality_classifier(documents, labels)
        )[["score"]].distinct(),
        [(0.5,)],
    )


def test_training_sample_is_bounded_and_scoring_uses_full_text(spark):
    texts = [
        generate_text(seed, 50 + seed) if seed % 2 else "BUY!! NOW$$ " * (25 + seed)
        for seed in range(200)
    ]
    documents = make_documents_df(spark, texts)
    labels = make_labels_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(200)] * 2
        + [(None, 1), (1, None), (2, 7)],
    )
    model = fit_quality_model(
        add_conflicting_columns(documents.union(documents)),
        add_conflicting_columns(labels),
        max_rows=30,
    )
    assert max(map(len, model.edges)) < 30
    assert (
        model.intercept
        == fit_quality_model(
            documents.repartition(3), labels.repartition(5), max_rows=30
        ).intercept
    )

    clean_text = generate_text(999, 200)
    unseen_df = add_conflicting_columns(
        make_documents_df(
            spark, [clean_text, clean_text, clean_text + " BUY!! NOW$$" * 200_000]
        )
    )
    filtered_df = drop_low_quality(unseen_df, model)
    assert (
        filtered_df.columns == unseen_df.columns
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert_rows_equal(
        filtered_df.select("doc_id", "score"), [(0, "extra"), (1, "extra")]
    )
