"""Detection and range partitioning of bursts, where one key has a large share of a table's rows in one time bucket.

A *range bound* is a position in a series' sort order: epoch microseconds, followed by integer tie-breakers.
Bounds only affect how work is distributed. ``operators.series`` returns the same results with any bounds or none.
"""

import json
from collections.abc import Sequence
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    get,
    lit,
    unix_micros,
    when,
    xxhash64,
)

from obslake.functions.times import MINUTE, epoch_bucket

RangeBounds = frozenset[tuple[int, ...]]

BURST_SECONDS = 5 * MINUTE
NUM_RANGES = 1_000

_SAMPLE_PER_RANGE = 8


def sample_range_bounds(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_breakers: Sequence[str] = (),
    num_ranges: int = NUM_RANGES,
) -> RangeBounds:
    """Sample bounds that cap each range at about ``1 / num_ranges`` of all rows per key and ``BURST_SECONDS`` bucket.

    The sample has at most 16 rows per range, and a large table without bursts yields no bounds. This counts ``df``
    and scans the given columns, so pass a materialized table rather than an expensive view of it.
    """
    sample_size = num_ranges * _SAMPLE_PER_RANGE
    bucket = xxhash64(*keys, epoch_bucket(time_col, BURST_SECONDS))
    micros = unix_micros(time_col)
    points = df.select(
        bucket.alias("_slot"), micros.alias("_micros"), *tie_breakers
    ).dropna()
    sample = (
        points.sample(sample_size / max(df.count(), sample_size), seed=0)
        .orderBy(*points.columns)
        .limit(2 * sample_size)
    )
    return frozenset(
        point[1:]
        for _, bucket_points in groupby(sample.collect(), itemgetter(0))
        for point in islice(bucket_points, _SAMPLE_PER_RANGE, None, _SAMPLE_PER_RANGE)
    )


def find_range_index(bounds: RangeBounds, *sort_columns: Column | str) -> Column:
    """Return the number of ``bounds`` at or before a row's ``sort_columns``, using binary search. Nulls sort first."""
    if not bounds:
        return lit(0)
    sorted_bounds = from_json(lit(json.dumps(sorted(bounds))), "array<array<bigint>>")
    sort_key = array(*sort_columns).cast("array<bigint>")
    strides = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(sorted_bounds, index + stride - 1) <= sort_key, index + stride
        ).otherwise(index)

    return aggregate(lit(strides), lit(0), advance)
