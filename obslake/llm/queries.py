"""Queries that run each operator with its production settings, as functions of ``(spark, tables)``.

``tables`` is a directory containing the Parquet tables ``documents``, ``benchmark``, ``labels`` and ``embeddings``.
Queries that train a model hold out one fold of the documents, so their results can be evaluated on unseen texts.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    nvl,
    octet_length,
    sha2,
    size,
    transform,
)

from obslake.llm import quality
from obslake.llm.additive import AdditiveModel
from obslake.llm.decontamination import find_contamination
from obslake.llm.identifiers import PII_KINDS
from obslake.llm.languages import identify_languages, fit_language_profiles
from obslake.llm.lattice import adapt_piece_model, load_vocabulary, with_lattice_score
from obslake.llm.mixing import plan_mix, round_robin_weights
from obslake.llm.neighbours import find_nearest_neighbours
from obslake.llm.personal_data import find_personal_data
from obslake.llm.sharding import assign_shards
from obslake.llm.simhash import group_near_duplicates
from obslake.llm.word_counts import add_one_scores, count_words, collect_frequent_words
from obslake.sources.tables import table_path

SOURCE_WEIGHTS = round_robin_weights([5, 2, 1])
NUM_SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
VOCABULARY_FILE = "piece_bpe_32k.model"


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(tables, name))


def load_reference_sql(name: str) -> str:
    """Load the DuckDB statement in ``sql/`` that defines the expected result of a query, or of its exact part."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_quality_classifier(documents: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Train the quality classifier on four fifths of the labels."""
    return quality.fit_quality_model(documents, labels.filter(~held_out(5, 0)))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Return, per document, the number of words covered by benchmark 10-grams and a digest of the matching items."""
    return find_contamination(
        read(spark, tables, "documents"), read(spark, tables, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's primary language and language count, training on two thirds of the documents."""
    documents = read(spark, tables, "documents")
    is_held_out = held_out(3, 1)
    predictions = identify_languages(
        documents, fit_language_profiles(documents.filter(~is_held_out))
    )
    n_languages = size("languages").alias("n_languages")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_languages
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id among its exact and near duplicates."""
    groups = group_near_duplicates(read(spark, tables, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return, per document, counts and a digest of the well-formed identifiers, and all spans as ``kind:start:end``."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        by_kind = concat(*(filter_by_kind(spans, kind) for kind in PII_KINDS))
        return array_join(
            transform(
                by_kind, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    well_formed = F.filter("spans", lambda span: ~span["discovered"])
    return find_personal_data(read(spark, tables, "documents")).documents.select(
        "doc_id",
        *(
            size(filter_by_kind(well_formed, kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(format_spans(well_formed), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(
    spark: SparkSession, tables: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the subword lattice model and an add-one smoothed word model.

    Both are trained on six sevenths of the documents. ``vocabulary`` is the path to a SentencePiece model file, and
    defaults to one in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    documents = read(spark, tables, "documents")
    is_held_out = held_out(7, 2)
    counts = count_words(documents, training=~is_held_out)
    model = adapt_piece_model(
        load_vocabulary(
            vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        ),
        counts,
    )
    frequent_words = collect_frequent_words(counts)
    scores = add_one_scores(
        with_lattice_score(documents, model, frequent_words),
        counts,
        ["doc_id", "score"],
        frequent_words,
    )
    metric_columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.select("doc_id", is_held_out.alias("held_out"), *metric_columns)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards of equal row count, clustered by language, source and length.

    ``size`` and ``text_crc32`` let a reader verify a shard. ``law`` names the balancing criterion. ``grown_shard`` is
    null because changing the shard count moves all shard boundaries along the curve.
    """
    text = nvl("text", lit(""))
    integrity_columns = {
        "size": octet_length(text).cast("long") + 1,
        "text_crc32": crc32(text),
    }
    return assign_shards(
        read(spark, tables, "documents").withColumns(integrity_columns),
        SHARD_DIMENSIONS,
        NUM_SHARDS,
    ).select(
        "doc_id",
        *integrity_columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the word count ``taken`` from each document, with source weights 5, 2, 1, 5, ... and at most 3 copies."""
    plan = plan_mix(read(spark, tables, "documents"), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets the quality threshold."""
    documents = read(spark, tables, "documents")
    scored = quality.with_quality_score(
        documents, train_quality_classifier(documents, read(spark, tables, "labels"))
    )
    predicted = (col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out(5, 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten nearest neighbours, among all embeddings, of each vector whose id is divisible by 100."""
    vectors = read(spark, tables, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0))
