"""Tests for the corpus pipeline, where each stage operates on the previous stage's output."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from obslake.llm.queries import read
from obslake.sources.scratch import materialize
from obslake.sources.tables import create_small_dataframe
from tests.llm.corpus import stored, add_conflicting_columns
from tests.support import get_physical_plan


def test_stages_drop_injected_documents_and_keep_clean_ones(spark, realistic_tables):
    documents = read(spark, realistic_tables, "documents")
    high_quality_df = documents.join(
        read(spark, realistic_tables, "labels").filter("quality = 1"), "doc_id"
    )
    first_text, second_text = (
        row.text
        for row in high_quality_df.select("text")
        .distinct()
        .orderBy(length("text").desc())
        .take(9)[::8]
    )
    benchmark_text = stored(realistic_tables, "benchmark")["text"][0].as_py()
    # Synthetic cases: spam, an exact duplicate, a near duplicate, and a new text contaminated with a benchmark item.
    injected_texts = [
        "!! ".join(first_text.upper().split()),
        first_text,
        first_text + " The end.",
        f"{second_text[:3000]} {benchmark_text}",
    ]
    spam_id, duplicate_id, near_duplicate_id, contaminated_id = injected_ids = range(
        10**6, 10**6 + 4
    )
    rows = [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in zip(injected_ids, injected_texts)
    ]

    df = documents.union(create_small_dataframe(spark, rows, documents.schema))
    id_counts = [Counter(df.toArrow()["doc_id"].to_pylist())]
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == documents.dtypes
        df = materialize(stage(spark, df, realistic_tables), name)
        id_counts.append(Counter(df.toArrow()["doc_id"].to_pylist()))

    for before, after, expected_dropped in zip(
        id_counts,
        id_counts[1:],
        [{spam_id}, {duplicate_id, near_duplicate_id}, {contaminated_id}],
    ):
        assert (
            set(injected_ids) & set(before - after) == expected_dropped
            and after <= before
            and len(after) > 0.8 * len(before)
        )
    assert (
        set(id_counts[4]) < set(id_counts[3])
        and max(id_counts[4].values()) in (2, 3)
        and id_counts[5] == id_counts[4]
    )


@pytest.mark.parametrize("folder", ["odd_corpus", "empty_corpus"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    result_df = corpus_pipeline.run(spark, tables_dir)
    assert result_df.columns == [
        *read(spark, tables_dir, "documents").columns,
        "curve_index",
        "shard",
        "slot",
    ]
    assert result_df.isEmpty() == (folder == "empty_corpus")


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_duplicates_null_ids_and_conflicting_columns(
    spark, odd_corpus, stage
):
    documents = read(spark, odd_corpus, "documents")
    input_df = add_conflicting_columns(
        documents.union(documents).union(documents.withColumn("doc_id", lit(None)))
    )
    result_df = stage(spark, input_df, odd_corpus)
    assert result_df.columns[: len(input_df.columns)] == input_df.columns
    assert {(row.key, row.size, row.row) for row in result_df.collect()} == {
        ("extra",) * 3
    }


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.deduplicate, corpus_pipeline.mix, corpus_pipeline.shard]
)
def test_stage_shuffles_document_text_once(spark, odd_corpus, stage):
    result_df = stage(spark, read(spark, odd_corpus, "documents"), odd_corpus)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        document_exchanges = re.findall(
            r"Exchange hashpartitioning\((?:cast\()?_[0-9a-f]{32}",
            get_physical_plan(result_df),
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (
        len(document_exchanges) == 2
    ), "one for the texts, and one for the decisions about them"
