"""Exact corpus word counts, and an add-one smoothed unigram model used as a baseline for other language models."""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    nvl,
    octet_length,
    sha2,
    struct,
    when,
)

from obslake.llm.texts import (
    find_word_indices,
    iter_slices,
    split_words,
    whole_text,
    with_arrow_columns,
)
from obslake.sources.scratch import materialize
from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Appended to every text. It cannot collide with a word, because words are never empty.
EOS_TOKEN = ""
# Large enough that most words repeat within a slice.
WORD_SLICE_BYTES = 2 << 20
MAX_FREQUENT_WORDS = 500_000

# Counting needs less memory per word, and larger slices return fewer rows to Spark.
_COUNTING_SLICE_BYTES = 4 << 20
# Longer words are keyed by their digest. The uppercase prefix avoids collisions with lowercased words.
_MAX_KEY_BYTES = 128
_DIGEST_PREFIX = "SHA"
_LOOKUP_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, rare array<string>"
)


def count_words(documents: DataFrame, training: Column | None = None) -> DataFrame:
    """Return a materialized table of each ``word`` with its total count (``seen``) and training count (``trained``).

    Texts are ASCII-lowercased and split on ASCII whitespace, and each contributes one :data:`EOS_TOKEN`. ``training``
    selects the training rows and defaults to all rows. Counts are pre-aggregated in each task before the shuffle.
    """
    is_training = lit(True) if training is None else training.eqNullSafe(True)
    texts = documents.select(whole_text().alias("text"), is_training.alias("training"))
    partial_counts = texts.mapInArrow(
        _count_words_in_batches, "word string, seen bigint, trained bigint"
    )
    counts = partial_counts.groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )
    return materialize(counts, "words")


def collect_frequent_words(
    counts: DataFrame, limit: int = MAX_FREQUENT_WORDS
) -> pa.Table:
    """Collect ``word`` and ``trained`` for up to ``limit`` most frequent words. Words over 128 bytes are hashed."""
    total_tokens = counts.select(F.sum("seen")).first()[0] or 0
    # A minimum count bounds the number of rows that the top-k sort has to merge.
    eligible = counts.filter(
        col("seen") > max(total_tokens // (32 * limit), 1)
    ).withColumn("word", _key("word"))
    return (
        eligible.orderBy(desc("seen"), "word")
        .limit(limit)
        .select("word", "trained")
        .toArrow()
    )


def add_one_scores(
    documents: DataFrame,
    counts: DataFrame,
    keep_columns: Sequence[str] = ("doc_id",),
    frequent: pa.Table | None = None,
) -> DataFrame:
    """Score each text against the ``trained`` counts with add-one smoothing. Returns ``keep_columns`` and:

    - ``n_tokens``: the number of words plus the EOS token. An empty text has one token.
    - ``n_known``: the number of tokens found in the training vocabulary.
    - ``train_tokens``: the total number N of training tokens, of which V are distinct.
    - ``base_score``: the sum of ``log10((count + 1) / (N + V + 1))`` over the tokens.

    Counts for the ``frequent`` words, which default to :func:`collect_frequent_words`, are shipped in the task closure.
    All other words are resolved with an exact join, and none of them is frequent enough to skew it.
    """
    totals = counts.select(F.sum("trained"), count_if(col("trained") > 0)).first()
    train_tokens, vocab_size = (total or 0 for total in totals)
    frequent = collect_frequent_words(counts) if frequent is None else frequent

    lookup_kernel = partial(
        _look_up_counts,
        frequent["word"].combine_chunks(),
        frequent["trained"].to_numpy(),
    )
    texts = documents.select(struct(*keep_columns).alias("kept"), "text")
    doc_stats = with_arrow_columns(
        texts, lookup_kernel, _LOOKUP_SCHEMA, slice_bytes=WORD_SLICE_BYTES
    ).drop("text")
    doc_stats = materialize(
        doc_stats.withColumn("row", monotonically_increasing_id()), "tokens"
    )

    vocabulary = counts.filter("trained > 0").withColumn("word", _key("word"))
    rare = doc_stats.select("row", explode("rare").alias("word")).join(
        vocabulary, "word"
    )
    rare = rare.groupBy("row").agg(
        count("*").alias("rare_known"), expr("sum(log10(trained + 1)) AS rare_counts")
    )
    log_counts = col("log_counts") + nvl("rare_counts", lit(0))
    result = (
        col("kept")
        .withField("n_tokens", col("n_tokens"))
        .withField("n_known", col("n_known") + nvl("rare_known", lit(0)))
        .withField("train_tokens", lit(train_tokens).cast("long"))
        .withField(
            "base_score",
            log_counts - col("n_tokens") * math.log10(train_tokens + vocab_size + 1),
        )
    )
    return (
        doc_stats.join(rare, "row", "left")
        .select(result.alias("result"))
        .select("result.*")
    )


def _count_words_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], _COUNTING_SLICE_BYTES)
    ):
        words, row_indices = split_words(chunk["text"])
        is_training = chunk["training"].to_numpy(zero_copy_only=False)
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct = encoded.dictionary
        yield pa.record_batch(
            {
                "word": pa.concat_arrays(
                    [distinct, pa.array([EOS_TOKEN], distinct.type)]
                ),
                "seen": np.append(np.bincount(codes), len(is_training)),
                "trained": np.append(
                    np.bincount(
                        codes[is_training[row_indices]], minlength=len(distinct)
                    ),
                    is_training.sum(),
                ),
            }
        )


def _key(column: str) -> Column:
    digest = concat(lit(_DIGEST_PREFIX), sha2(column, 256))
    return when(octet_length(column) > _MAX_KEY_BYTES, digest).otherwise(col(column))


def _to_word_keys(words: pa.Array) -> pa.Array:
    """Compute the same lookup keys as :func:`_key` for an Arrow array."""
    is_long = pc.greater(pc.binary_length(words), _MAX_KEY_BYTES)
    digests = [
        _DIGEST_PREFIX + sha256(word.encode()).hexdigest()
        for word in words.filter(is_long).to_pylist()
    ]
    return pc.replace_with_mask(words, is_long, pa.array(digests, words.type))


def _look_up_counts(
    frequent: pa.Array, trained: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    words, row_indices = split_words(texts)
    tokens = pa.concat_arrays(
        [words, pa.array([EOS_TOKEN] * len(texts), words.type)]
    ).dictionary_encode()
    row_indices = np.concatenate([row_indices, np.arange(len(texts))])
    keys = _to_word_keys(tokens.dictionary)
    codes = tokens.indices.to_numpy()
    vocab_indices = find_word_indices(frequent, keys)[codes]
    counts = trained[vocab_indices[vocab_indices >= 0]]
    matched_rows = row_indices[vocab_indices >= 0]
    rare_indices = np.flatnonzero(vocab_indices < 0)
    rare_indices = rare_indices[np.argsort(row_indices[rare_indices], kind="stable")]
    rare_offsets = np.searchsorted(row_indices[rare_indices], np.arange(len(texts) + 1))
    columns = {
        "n_tokens": np.bincount(row_indices),
        "n_known": np.bincount(matched_rows[counts > 0], minlength=len(texts)),
        "log_counts": np.bincount(matched_rows, np.log10(counts + 1), len(texts)),
        "rare": pa.ListArray.from_arrays(rare_offsets, keys.take(codes[rare_indices])),
    }
    return pa.record_batch(columns).to_struct_array()
