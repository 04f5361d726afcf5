"""Helpers for running Python kernels over a text column in bounded memory, plus shared tokenization utilities."""

from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 1 << 20


def whole_text(column: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def word_count(column: str = "text") -> Column:
    """Count the words in the text, splitting on ASCII whitespace."""
    return regexp_count(whole_text(column), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def with_arrow_columns(
    documents: DataFrame,
    kernel: Callable,
    schema: str,
    *extra_columns: Column,
    slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``text`` without a shuffle.

    ``kernel`` receives an Arrow array holding about ``slice_bytes`` of text, followed by the matching rows of each of
    the ``extra_columns``. It must return one tuple per text, or an Arrow struct array.
    """
    struct = StructType.fromDDL(schema)
    arrow_struct = to_arrow_type(struct)

    @arrow_udf(struct)
    def run_kernel(*columns: pa.Array) -> pa.Array:
        outputs = (
            kernel(*(column[rows] for column in columns))
            for rows in iter_slices(columns[0], slice_bytes)
        )
        return pa.concat_arrays(
            [pa.array(output, arrow_struct) for output in chain([[]], outputs)]
        )

    result = run_kernel(whole_text(), *extra_columns)
    return documents.withColumns({name: result[name] for name in struct.names})


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, each smaller than ``slice_bytes`` excluding its first text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
        // slice_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for bounds in pairwise([*starts, len(texts)]):
        yield slice(*bounds)
        # Arrow's allocator would otherwise retain the memory freed while processing the slice.
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize as :func:`word_count` does, returning the ASCII-lowercased words and the row index of each."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


def find_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return the index in ``vocabulary`` of each of the distinct ``words``, or -1 if it is missing.

    The hash table is built on ``words`` only, because ``vocabulary`` is large.
    """
    matches = pc.index_in(vocabulary, words).fill_null(-1).to_numpy()
    indices = np.full(len(words), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def normalise_spaces(data: bytes) -> bytes:
    """Return ``data`` with exactly one space at each end and between words."""
    data = b" %b " % data
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    return data
