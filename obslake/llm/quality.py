"""An interpretable quality classifier: an additive model of lookup tables over document-level text statistics."""

import math
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from obslake.llm.additive import AdditiveModel, fit_additive_model
from obslake.llm.texts import split_words, with_arrow_columns
from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_TRAINING_ROWS = 50_000
QUALITY_THRESHOLD = 0.3

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "exclamations": b"!?",
    "symbols": string.punctuation.encode().translate(
        None, f"{_PROSE_PUNCTUATION}!?".encode()
    ),
    "non_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)

FEATURE_NAMES = (
    *(f"share_of_{name}" for name in _BYTE_CLASSES),
    "log_words",
    "bytes_per_word",
    "words_per_line",
    "vocabulary_growth",
    "share_of_top_word",
    "share_of_doubled_words",
    "share_of_repeated_word_pairs",
    "share_of_repeated_lines",
)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit a binary classifier for ``quality`` on the texts of the documents that join to ``labels`` on ``doc_id``.

    The model is fitted on a deterministic pseudo-random sample of at most ``max_rows`` labels. Only that sample is
    broadcast, and only its features (:data:`FEATURE_NAMES`) are collected. Labels other than 0 and 1 are ignored.
    Labels and rows are deduplicated, and conflicting labels are both kept.
    """
    valid_labels = labels.filter(
        col("quality").isin(0, 1) & col("doc_id").isNotNull()
    ).select("doc_id", "quality")
    id_hash = xxhash64("doc_id")
    # Pre-filter so the sort and limit does not have to merge max_rows rows from every partition.
    prefiltered = valid_labels.filter(
        pmod(id_hash, lit(max(valid_labels.distinct().count(), 1))) < 2 * max_rows
    ).distinct()
    sample = prefiltered.orderBy(id_hash, "quality").limit(max_rows)

    texts = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    features_df = (
        with_arrow_columns(
            texts,
            lambda batch: zip(_build_feature_matrix(batch)),
            "features array<double>",
        )
        .drop("text")
        .distinct()
    )
    examples = (
        features_df.orderBy(id_hash, "quality", "features").limit(max_rows).toArrow()
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_additive_model(features, examples["quality"].to_numpy())


def with_quality_score(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the predicted probability of good quality. Uses only the text and requires no shuffle.

    An empty text has all-zero features and is scored like any other.
    """
    return with_arrow_columns(documents, partial(_score_batch, model), "score double")


def drop_low_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    scored = with_quality_score(
        documents.select("text", struct("*").alias("row")), model
    )
    return scored.filter(col("score") >= threshold).select("row.*")


def _score_batch(model: AdditiveModel, texts: pa.Array) -> Iterator[tuple[float]]:
    return zip(model.predict(_build_feature_matrix(texts)))


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    words, text_indices = split_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    word_ids_by_text = np.split(
        word_ids, np.searchsorted(text_indices, np.arange(1, len(texts)))
    )
    return np.array(
        list(
            map(
                _extract_text_features,
                texts.cast(pa.large_binary()).to_pylist(),
                word_ids_by_text,
            )
        )
    )


def _extract_text_features(text: bytes, words: np.ndarray) -> list[float]:
    """Compute one text's features in :data:`FEATURE_NAMES` order. ``words`` holds its dictionary-encoded word ids."""
    lines = [line for line in text.splitlines() if line.strip()]
    unigram_counts, bigram_counts = (
        np.unique_counts(ngrams).counts
        for ngrams in (words, words[:-1] << 32 | words[1:])
    )
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        *np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
        / max(len(text), 1),
        math.log1p(len(words)),
        len(text) / n_words,
        len(words) / n_lines,
        math.log1p(len(unigram_counts)) / math.log1p(n_words),
        (unigram_counts.max(initial=1) - 1) / n_words,
        np.count_nonzero(words[:-1] == words[1:]) / n_words,
        (bigram_counts - 1).sum() / n_words,
        (len(lines) - len(set(lines))) / n_lines,
    ]
