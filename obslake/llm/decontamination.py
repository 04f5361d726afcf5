"""Benchmark contamination detection using an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: A-Z are lowercased, and a word is a run of digits, ASCII
letters and non-ASCII characters. Matching is therefore insensitive to ASCII case, punctuation and spacing.

An item's ten-word windows overlap, so indexing them directly would store each word ten times. The automaton indexes
five-word anchors instead, spaced so that every window contains a complete anchor. When the scan matches an anchor,
the few windows around it are verified by exact lookup. An item shorter than a window is a single anchor.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, struct

from obslake.llm.texts import normalise_spaces, whole_text, with_arrow_columns
from obslake.sources.scratch import materialize
from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_WORDS = 10
# Memory budget for one scan, per Python process in the job. Fits about 400,000 words of benchmark text.
MAX_SCANNER_BYTES = 256 << 20

# Size of an automaton state, and the overhead per window and per item ID excluding their characters.
_STATE_BYTES = 80
_WINDOW_BYTES = 160
_ID_BYTES = 16
_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, words: bigint>>"
)
_SCAN_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)

_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


class _Scanner:
    """An automaton mapping anchors to their word counts, plus a lookup from each window to its item IDs."""

    def __init__(self, window_words: int):
        self.window_words = window_words
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.item_ids: dict[str, list[str]] = {}
        self.size_bytes = 0

    def add(self, window: str, anchor: str, item_id: str | None) -> None:
        """Index a window and the anchor used to find it."""
        if self.automaton.add_word(anchor, anchor.count(" ") - 1):
            self.size_bytes += _STATE_BYTES * len(anchor)
        if window not in self.item_ids:
            self.item_ids[window] = []
            self.size_bytes += _WINDOW_BYTES + len(window)
        if item_id is not None:
            self.item_ids[window].append(item_id)
            self.size_bytes += _ID_BYTES + len(item_id)

    def finish(self) -> "_Scanner":
        """Build the automaton's failure links. Must be called before scanning."""
        self.automaton.make_automaton()
        return self

    def occurrences(self, normalised: str) -> Iterator[tuple[int, int, str]]:
        """Yield ``(start, stop, window)`` for each match in a normalised text, with half-open word indices."""
        spaces = None
        for end, length in self.automaton.iter(normalised) if self.item_ids else ():
            if spaces is None:
                spaces = memoryview(
                    np.flatnonzero(
                        np.frombuffer(normalised.encode("latin-1"), np.uint8) == 0x20
                    )
                )
            anchor_stop = bisect_left(spaces, end)
            candidates = [(anchor_stop - length, anchor_stop)]
            if length == _anchor_word_count(self.window_words):
                stops = range(
                    max(anchor_stop, self.window_words),
                    min(anchor_stop - length + self.window_words + 1, len(spaces)),
                )
                candidates += [(stop - self.window_words, stop) for stop in stops]
            for start, stop in candidates:
                if (
                    window := normalised[spaces[start] : spaces[stop] + 1]
                ) in self.item_ids:
                    yield start, stop, window


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    item_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_bytes: int = MAX_SCANNER_BYTES,
) -> DataFrame:
    """Flag the words in each document that are covered by a matching benchmark window.

    A window is ``window_words`` consecutive words from one of an item's ``item_columns``, such as its question or
    answer. A shorter text forms a single window; a null text or one with no words forms none. Adds:

    - ``n_words`` and ``n_hit``: the document's total and flagged word counts.
    - ``item_ids``: the distinct ``item_id`` values of the matched windows, as sorted strings. An item with a null ID
      still flags words, but is not listed.
    - ``spans``: each run of flagged words, with ``start`` and exclusive ``end`` in code points of the original text.

    The items are compiled into one automaton and each text is scanned once, without a shuffle. If the items need more
    than ``max_bytes`` of memory, they are split across several scans with the same result. Each additional scan
    materializes the documents once, so set the limit as high as memory allows.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    initial_columns = {
        "item_ids": array().cast("array<string>"),
        "spans": array().cast(_SPANS_TYPE),
    }
    scanned_df = documents.withColumns(initial_columns)
    for scan_index, scanner in enumerate(
        _build_scanners(benchmark, item_columns, window_words, max_bytes)
    ):
        input_df = materialize(scanned_df, "scan") if scan_index else scanned_df
        scanned_df = with_arrow_columns(
            input_df,
            partial(_scan_texts, scanner),
            _SCAN_RESULT_SCHEMA,
            *map(col, initial_columns),
        )
    return scanned_df


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the rows with no contamination, unchanged. ``options`` are passed to :func:`find_contamination`."""
    scanned_df = find_contamination(
        documents.select("text", struct("*").alias("row")), benchmark, **options
    )
    return scanned_df.filter("n_hit = 0").select("row.*")


def _normalise(text: str) -> str:
    """Return the normalised words delimited by single spaces, with one character per UTF-8 byte."""
    return normalise_spaces(text.encode().translate(_NORMALISATION_TABLE)).decode(
        "latin-1"
    )


def _anchor_word_count(window_words: int) -> int:
    return (window_words + 1) // 2


def _iter_windows(text: str, window_words: int) -> Iterator[tuple[str, str]]:
    """Yield an item's ``(window, anchor)`` pairs. The stride ensures that every window contains a complete anchor."""
    words = _normalise(text).split(" ")[1:-1]
    anchor_words = _anchor_word_count(window_words)

    def join_words(start: int, length: int) -> str:
        return f" {' '.join(words[start : start + length])} "

    if 0 < len(words) < window_words:
        yield join_words(0, len(words)), join_words(0, len(words))
    stride = window_words - anchor_words + 1
    for start in range(len(words) - window_words + 1):
        yield join_words(start, window_words), join_words(
            start + -start % stride, anchor_words
        )


def _build_scanners(
    benchmark: DataFrame, columns: Sequence[str], window_words: int, max_bytes: int
) -> Iterator[_Scanner]:
    """Yield one or more scanners that together index every benchmark window."""
    text_col = explode(array(*map(whole_text, columns)))
    scanner = _Scanner(window_words)
    for item_id, text in benchmark.select(
        col("item_id").cast("string"), text_col
    ).toLocalIterator():
        for window, anchor in _iter_windows(text, window_words):
            if scanner.size_bytes > max_bytes:
                yield scanner.finish()
                scanner = _Scanner(window_words)
            scanner.add(window, anchor, item_id)
    yield scanner.finish()


def _scan_texts(scanner: _Scanner, *columns: pa.Array) -> Iterator[tuple]:
    return map(
        partial(_scan_text, scanner), *(column.to_pylist() for column in columns)
    )


def _scan_text(
    scanner: _Scanner, text: str, earlier_ids: list[str], earlier_spans: list[dict]
) -> tuple:
    normalised = _normalise(text)
    hit_mask = bytearray(normalised.count(" ") - 1)
    matched_windows = set()
    for span in earlier_spans:
        hit_mask[span["first_word"] : span["first_word"] + span["words"]] = (
            b"\1" * span["words"]
        )
    for start, stop, window in scanner.occurrences(normalised):
        hit_mask[start:stop] = b"\1" * (stop - start)
        matched_windows.add(window)
    item_ids = set(earlier_ids).union(*map(scanner.item_ids.get, matched_windows))
    return (
        len(hit_mask),
        hit_mask.count(1),
        sorted(item_ids),
        list(_iter_marked_spans(text, hit_mask)) if 1 in hit_mask else [],
    )


def _iter_marked_spans(
    text: str, hit_mask: bytearray
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the span of each run of flagged words in the original text. Normalisation preserves word indices."""
    words = _WORD_PATTERN.finditer(text)
    words_consumed = 0
    for run in re.finditer(b"\1+", hit_mask):
        first = next(islice(words, run.start() - words_consumed, None))
        last = next(islice(words, len(run[0]) - 2, None)) if len(run[0]) > 1 else first
        words_consumed = run.end()
        yield first.start(), last.end(), run.start(), len(run[0])
