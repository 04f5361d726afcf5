"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams. A document is a sequence of short chunks, each
in a single language drawn from the document's mixture weights. The weights are estimated by expectation-maximisation
(EM), and a language is added to the mixture only if it improves the likelihood by more than a penalty. Based on
Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from obslake.llm.texts import (
    normalise_spaces,
    iter_slices,
    whole_text,
    with_arrow_columns,
)
from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (2, 3, 4)
_CHUNK_BYTES = 16
_BUCKET_BITS = 17
_PADDING_BUCKET = 1 << _BUCKET_BITS
# Probability mass spread uniformly over all n-grams. An n-gram unseen in training scores the same in every language.
_SMOOTHING = 0.01
_EM_STEPS = 12

_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


class LanguageProfiles(NamedTuple):
    """Language names, log priors from document counts, and log likelihoods by n-gram bucket and language."""

    names: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def fit_language_profiles(
    documents: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Fit language profiles from n-gram counts over the full ``text`` of every row with a non-null ``lang``.

    The profiles use half a megabyte per language, regardless of corpus size. Raises ``ValueError`` if there are more
    than ``max_languages`` distinct labels, which suggests a bad label column.
    """
    labelled_df = documents.filter(col("lang").isNotNull()).select(
        "lang", whole_text().alias("text")
    )
    doc_counts = dict(
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} distinct values")

    names = list(doc_counts)
    partial_counts_df = labelled_df.mapInArrow(
        partial(_count_ngrams, names), "language bigint, bucket bigint, seen bigint"
    )
    totals = (
        partial_counts_df.groupBy("language", "bucket")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    counts = np.zeros((_PADDING_BUCKET + 1, len(names)), np.float32)
    counts[totals["bucket"].to_numpy(), totals["language"].to_numpy()] = totals[
        "seen"
    ].to_numpy()
    log_likelihoods = np.log(
        (1 - _SMOOTHING) * counts / np.maximum(counts.sum(axis=0), 1)
        + _SMOOTHING / _PADDING_BUCKET
    )
    log_likelihoods[_PADDING_BUCKET] = 0
    return LanguageProfiles(
        names,
        np.log([count / sum(doc_counts.values()) for count in doc_counts.values()]),
        log_likelihoods,
    )


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, penalty: float = 3.0
) -> DataFrame:
    """Predict the languages of each document from its ``text`` alone, without a shuffle. Adds:

    - ``languages``: the selected languages and their ``share`` of the text, sorted by descending share, then name.
    - ``lang_pred``: the top language.
    - ``score``: the top language's share, multiplied by its probability relative to the unselected languages.

    Each additional language must improve the log likelihood by ``penalty * log(1 + num_chunks)``. If a text has no
    letters or ``profiles`` has no languages, the prediction is ``und`` with a score of 0.
    """
    slice_bytes = (4 << 20) // max(len(profiles.names), 4)
    return with_arrow_columns(
        documents,
        partial(_identify_batch, profiles, penalty),
        _PREDICTION_SCHEMA,
        slice_bytes=slice_bytes,
    )


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalised byte chunks and the chunk count per text. Zero padding keeps n-grams from spanning texts."""
    padded = []
    for text in pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist():
        letters = normalise_spaces(text.translate(_LETTER_TRANSLATION_TABLE)) + bytes(
            max(_NGRAM_ORDERS) - 1
        )
        padded.append(letters + bytes(-len(letters) % _CHUNK_BYTES))
    chunks = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, _CHUNK_BYTES)
    return chunks, np.array([len(letters) // _CHUNK_BYTES for letters in padded])


def _ngram_buckets(chunks: np.ndarray) -> Iterator[np.ndarray]:
    """For each byte position and n-gram order, yield the hash bucket of the n-gram ending there in every chunk."""
    last_four_bytes = np.roll(chunks.view(">u4")[:, -1], 1).astype(np.uint32)
    for column in np.ascontiguousarray(chunks.T):
        last_four_bytes = last_four_bytes << 8 | column
        for order in _NGRAM_ORDERS:
            hashes = (last_four_bytes & np.uint32(256**order - 1)) * np.uint32(
                0x9E3779B1
            )
            yield np.where(column, hashes >> (32 - _BUCKET_BITS), _PADDING_BUCKET)


def _count_ngrams(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_PADDING_BUCKET + 1, np.int64))
    for batch in batches:
        for name in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], name))
            for row_slice in iter_slices(texts):
                for buckets in _ngram_buckets(_chunk_texts(texts[row_slice])[0]):
                    np.add.at(counts[name], buckets, 1)
    for name, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts[:_PADDING_BUCKET])
        language_ids = np.full(len(buckets), names.index(name))
        yield pa.record_batch(
            {
                "language": language_ids,
                "bucket": buckets,
                "seen": bucket_counts[buckets],
            }
        )


def _identify_batch(
    profiles: LanguageProfiles, penalty: float, texts: pa.Array
) -> Iterator[tuple]:
    if not profiles.names:
        yield from [(UNDETERMINED, 0.0, [])] * len(texts)
        return
    chunks, chunk_counts = _chunk_texts(texts)
    # Overlapping n-grams count every byte sum(_NGRAM_ORDERS) times, so rescale to count it once.
    log_likelihoods = sum(
        profiles.log_likelihoods.take(buckets, axis=0)
        for buckets in _ngram_buckets(chunks)
    )
    log_likelihoods = np.ascontiguousarray(log_likelihoods.T, np.float64) / sum(
        _NGRAM_ORDERS
    )
    log_likelihoods -= log_likelihoods.max(axis=0)

    monolingual_scores = (
        _sum_per_text(log_likelihoods, chunk_counts) + profiles.log_priors[:, None]
    )
    shares = _select_languages(
        np.exp(log_likelihoods),
        chunk_counts,
        monolingual_scores.argmax(axis=0),
        penalty * np.log1p(chunk_counts),
    )
    top_scores = np.take_along_axis(
        monolingual_scores, shares.argmax(axis=0)[None], axis=0
    )[0]
    unselected_scores = np.logaddexp.reduce(
        np.where(shares > 0, -np.inf, monolingual_scores), axis=0
    )
    scores = np.minimum(
        shares.max(axis=0)
        * np.exp(top_scores - np.logaddexp(top_scores, unselected_scores)),
        1.0,
    )

    for text, score, mixture in zip(texts.to_pylist(), scores, shares.T.tolist()):
        languages = sorted(
            (pair for pair in zip(profiles.names, mixture) if pair[1]),
            key=lambda pair: -pair[1],
        )
        yield (
            (languages[0][0], score, languages)
            if any(map(str.isalpha, text))
            else (UNDETERMINED, 0.0, [])
        )


def _select_languages(
    likelihoods: np.ndarray,
    chunk_counts: np.ndarray,
    initial_ids: np.ndarray,
    min_gains: np.ndarray,
) -> np.ndarray:
    """Return shares by language and text using greedy forward selection. Each text starts from ``initial_ids`` and adds
    languages by descending unrestricted share until the log likelihood gain no longer exceeds ``min_gains``.
    """
    language_ids = np.arange(len(likelihoods))[:, None]
    shares, scores = _estimate_shares(
        likelihoods, chunk_counts, language_ids == initial_ids, steps=0
    )
    unrestricted_shares, _ = _estimate_shares(
        likelihoods, chunk_counts, np.ones_like(shares, bool)
    )
    is_active = np.ones(len(chunk_counts), bool)
    for candidates in np.argsort(
        np.where(language_ids == initial_ids, 1, -unrestricted_shares),
        axis=0,
        kind="stable",
    )[:-1]:
        active_indices = np.flatnonzero(is_active)
        if not len(active_indices):
            break
        allowed = (shares[:, active_indices] > 0) | (
            language_ids == candidates[active_indices]
        )
        active_likelihoods = likelihoods.compress(
            np.repeat(is_active, chunk_counts), axis=1
        )
        trial_shares, trial_scores = _estimate_shares(
            active_likelihoods, chunk_counts[active_indices], allowed
        )
        is_active[active_indices] = improved = (
            trial_scores - scores[active_indices] > min_gains[active_indices]
        )
        shares[:, is_active], scores[is_active] = (
            trial_shares[:, improved],
            trial_scores[improved],
        )
    return shares


def _estimate_shares(
    likelihoods: np.ndarray,
    chunk_counts: np.ndarray,
    allowed: np.ndarray,
    steps: int = _EM_STEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on all texts at once. Return the shares of the ``allowed`` languages and each text's log likelihood."""
    shares = allowed / allowed.sum(axis=0)
    joint = likelihoods * np.repeat(shares, chunk_counts, axis=1)
    for _ in range(steps):
        shares = _sum_per_text(joint / joint.sum(axis=0), chunk_counts) / chunk_counts
        joint = likelihoods * np.repeat(shares, chunk_counts, axis=1)
    return shares, _sum_per_text(np.log(joint.sum(axis=0)), chunk_counts)


def _sum_per_text(values: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(chunk_counts) - chunk_counts, axis=-1)
