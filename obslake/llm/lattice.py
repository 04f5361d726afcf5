"""A unigram subword language model that scores a text by marginalising over all segmentations (Kudo, 2018).

The pieces come from an existing SentencePiece vocabulary, which is never modified. A text is modelled as a sequence of
space-prefixed words followed by an end-of-sequence (EOS) piece. Pieces never cross word boundaries, so a text's
lattice factorises into per-word lattices. Every single byte is a piece, so every text has a nonzero probability.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.llm.texts import (
    find_word_indices,
    iter_slices,
    split_words,
    with_arrow_columns,
)
from obslake.llm.word_counts import EOS_TOKEN, WORD_SLICE_BYTES
from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

EOS_PIECE = b""
ADAPTATION_PASSES = 2

# Words up to this length are scored in vectorised batches. Longer ones would stall a batch and are scored individually.
_LONG_WORD_BYTES = 128
_LATTICE_BATCH_BYTES = 1 << 18
_WORD_START, _WORD_END = b" \n"


class PieceModel:
    """Subword pieces with their natural log probabilities, and a trie for matching them in words."""

    def __init__(self, weights: Mapping[bytes, float]):
        """``weights`` need not sum to one, but must include :data:`EOS_PIECE`."""
        self.pieces = list(weights)
        self.log_probabilities = np.log(
            np.array(list(weights.values())) / math.fsum(weights.values())
        )
        self.end = self.pieces.index(EOS_PIECE)

        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        prefixes = sorted(
            {
                piece[:length]
                for piece in self.pieces
                for length in range(len(piece) + 1)
            }
        )
        self._states = {prefix: state for state, prefix in enumerate(prefixes)}
        # Each state's incoming transition is keyed by its parent state and last byte. The root has none.
        self._steps = pd.Index(
            [
                -1,
                *(
                    self._states[prefix[:-1]] << 8 | prefix[-1]
                    for prefix in prefixes[1:]
                ),
            ]
        )
        self._piece_at = np.array([piece_to_id.get(prefix, -1) for prefix in prefixes])

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's probability, marginalised over its segmentations."""
        scores = np.empty(len(words))
        is_long = pc.binary_length(words).to_numpy() > _LONG_WORD_BYTES
        scores[is_long] = [
            self._long_word_score(b" " + word.encode())
            for word in words.filter(is_long).to_pylist()
        ]
        short_indices = np.flatnonzero(~is_long)
        short_words = words.filter(~is_long)
        for row_slice in iter_slices(short_words, _LATTICE_BATCH_BYTES):
            packed = _pack_words(short_words[row_slice])
            scores[short_indices[row_slice]] = self._sum_paths(
                packed == _WORD_START, self._arcs(packed)
            )[packed == _WORD_END]
        return scores

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts by forward-backward over short ``words``, weighted by their ``counts``."""
        packed = _pack_words(words)
        arcs = list(self._arcs(packed))
        forward = self._sum_paths(packed == _WORD_START, arcs)
        backward = self._sum_paths(
            packed == _WORD_END,
            [(ends, starts, piece_ids) for starts, ends, piece_ids in arcs[::-1]],
        )
        forward += (np.log(counts) - forward[packed == _WORD_END])[
            np.cumsum(packed == _WORD_START) - 1
        ]
        expected_counts = np.zeros(len(self.pieces))
        for starts, ends, piece_ids in arcs:
            np.add.at(
                expected_counts,
                piece_ids,
                np.exp(
                    forward[starts] + self.log_probabilities[piece_ids] + backward[ends]
                ),
            )
        return expected_counts

    def _arcs(
        self, packed: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield lattice arcs for packed words as ``(starts, ends, piece_ids)``, ordered by start within the word."""
        starts = np.flatnonzero(packed == _WORD_START)
        while len(starts):
            ends, states = starts, np.zeros_like(starts)
            for length in count(1):
                states = self._steps.get_indexer(states << 8 | packed[ends])
                if not len(active := np.flatnonzero(states > 0)):
                    break
                ends, states = ends[active] + 1, states[active]
                piece_ids = self._piece_at[states]
                matches = np.flatnonzero(piece_ids >= 0)
                yield ends[matches] - length, ends[matches], piece_ids[matches]
            starts = starts[packed[starts + 1] != _WORD_END] + 1

    def _sum_paths(self, is_origin: np.ndarray, arcs) -> np.ndarray:
        """Run the forward algorithm in log space, summing the weights of all paths from an origin to each position."""
        log_weights = np.where(is_origin, 0.0, -np.inf)
        for sources, targets, piece_ids in arcs:
            log_weights[targets] = np.logaddexp(
                log_weights[targets],
                log_weights[sources] + self.log_probabilities[piece_ids],
            )
        return log_weights

    def _long_word_score(self, word: bytes) -> float:
        """Run the forward algorithm on one word of any length, storing only the positions that a piece can span."""
        incoming = defaultdict(list, {0: [0.0]})
        for start in range(len(word)):
            log_weight = _log_sum_exp(incoming.pop(start))
            for end in range(start + 1, len(word) + 1):
                if (state := self._states.get(word[start:end])) is None:
                    break
                if (piece_id := self._piece_at.item(state)) >= 0:
                    incoming[end].append(
                        log_weight + self.log_probabilities.item(piece_id)
                    )
        return _log_sum_exp(incoming[len(word)])


def load_vocabulary(model_file: str) -> PieceModel:
    """Load the pieces of a SentencePiece model, weighted by the model's scores.

    Unigram scores are log probabilities. BPE scores are merge ranks, which are converted to weights using Zipf's law.
    Pieces with internal whitespace can never match a word and are dropped. Fallback bytes get the lowest piece weight.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    ]
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ").encode()
        for piece_id in piece_ids
    ]
    scores = np.array([processor.get_score(piece_id) for piece_id in piece_ids])
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
    weights = 1 / ranks if (scores == scores.round()).all() else np.exp(scores)

    fallback = dict.fromkeys(
        [EOS_PIECE, *(bytes([byte]) for byte in range(256))], weights.min()
    )
    candidates = fallback | dict(zip(pieces, weights))
    return PieceModel(
        {
            piece: weight
            for piece, weight in candidates.items()
            if _is_within_word_piece(piece)
        }
    )


def adapt_piece_model(
    model: PieceModel, counts: DataFrame, passes: int = ADAPTATION_PASSES
) -> PieceModel:
    """Re-estimate piece probabilities from the ``trained`` counts of all words, using expectation-maximisation.

    The input model initialises the estimate and serves as its prior, with a total weight of one pseudo-count per
    piece. Each task returns one value per piece. Very long words are split into chunks here, but never in scoring.
    """
    prior = np.exp(model.log_probabilities) * len(model.pieces)
    words_df = counts.where("trained > 0").select("word", "trained")
    for _ in range(passes):
        partial_counts_df = words_df.hint("rebalance").mapInArrow(
            partial(_expect, model), "piece bigint, uses double"
        )
        totals = (
            partial_counts_df.groupBy("piece")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        expected_counts = np.bincount(
            totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(prior)
        )
        model = PieceModel(dict(zip(model.pieces, prior + expected_counts)))
    return model


def with_lattice_score(
    documents: DataFrame, model: PieceModel, frequent_words: pa.Table | None = None
) -> DataFrame:
    """Add ``score``, the log10 probability of ``text`` marginalised over all segmentations, without a shuffle.

    A-Z are lowercased and whitespace is collapsed to single spaces. An empty text has the probability of the EOS piece.
    Scores for ``frequent_words``, from :func:`~obslake.llm.word_counts.collect_frequent_words`, are precomputed once
    rather than in every task. This saves time and does not affect the results.
    """
    known = (
        pa.array([], pa.string())
        if frequent_words is None
        else frequent_words["word"].combine_chunks()
    )
    score_fn = partial(_score_batch, model, known, model.word_scores(known))
    return with_arrow_columns(
        documents, score_fn, "score double", slice_bytes=WORD_SLICE_BYTES
    )


def _score_batch(
    model: PieceModel, known: pa.Array, known_scores: np.ndarray, texts: pa.Array
) -> Iterator[tuple[float]]:
    words, text_indices = split_words(texts)
    encoded = words.dictionary_encode()
    known_indices = find_word_indices(known, encoded.dictionary)
    scores = np.empty(len(known_indices))
    scores[known_indices >= 0] = known_scores[known_indices[known_indices >= 0]]
    scores[known_indices < 0] = model.word_scores(
        encoded.dictionary.filter(known_indices < 0)
    )
    text_scores = np.bincount(
        text_indices, scores[encoded.indices.to_numpy()], len(texts)
    )
    return zip((text_scores + model.log_probabilities[model.end]) / math.log(10))


def _expect(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros(len(model.pieces))
    for batch in batches:
        is_eos = pc.equal(batch["word"], EOS_TOKEN)
        expected_counts[model.end] += batch["trained"].filter(is_eos).to_numpy().sum()
        for sub_batch in _split_long_words(batch.filter(pc.invert(is_eos))):
            for row_slice in iter_slices(sub_batch["word"], _LATTICE_BATCH_BYTES):
                expected_counts += model.expected_uses(
                    sub_batch["word"][row_slice],
                    sub_batch["trained"][row_slice].to_numpy(),
                )
    yield pa.record_batch(
        {
            "piece": np.flatnonzero(expected_counts),
            "uses": expected_counts[expected_counts != 0],
        }
    )


def _split_long_words(counts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    is_long = pc.binary_length(counts["word"]).to_numpy() > _LONG_WORD_BYTES
    yield counts.filter(~is_long)
    chunks = [
        row | {"word": row["word"][start : start + _LONG_WORD_BYTES]}
        for row in counts.filter(is_long).to_pylist()
        for start in range(0, len(row["word"]), _LONG_WORD_BYTES)
    ]
    yield pa.RecordBatch.from_pylist(chunks, counts.schema)


def _pack_words(words: pa.Array) -> np.ndarray:
    """Pack words into a flat byte array, each with a leading space and a trailing newline (which no piece contains)."""
    delimited = pc.binary_join_element_wise(
        chr(_WORD_START), words.cast(pa.string()), chr(_WORD_END), ""
    )
    return np.frombuffer(
        delimited.buffers()[2], np.uint8, pc.sum(pc.binary_length(delimited)).as_py()
    )


def _is_within_word_piece(piece: bytes) -> bool:
    return not any(byte in b" \t\n\v\f\r" for byte in piece.removeprefix(b" "))


def _log_sum_exp(log_values: list[float]) -> float:
    max_value = max(log_values)
    return max_value + math.log(
        sum(math.exp(value - max_value) for value in log_values)
    )
