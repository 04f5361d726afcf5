"""Shard documents along a Hilbert curve, so a filter on any of the clustering columns can skip most files."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    make_valid_utf8,
    nvl,
    octet_length,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, TimestampType

from obslake.llm.ordering import (
    join_key_table,
    build_row_key,
    build_key_table,
    with_prefix_sum,
)
from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BITS_PER_AXIS = 8


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    by_bytes: bool = False,
    bits: int = BITS_PER_AXIS,
) -> DataFrame:
    """Order rows along a Hilbert curve over the ``dimensions`` columns and split them into ``n_shards`` ranges.

    Adds ``curve_index``, ``shard`` and ``slot``, the consecutive 0-based row number within the shard. Shard row
    counts differ by at most one. With ``by_bytes``, shard sizes are instead within one document of the mean, where a
    row's size is its text length in bytes plus one.

    Each dimension, numeric or text, is quantised to ``2 ** bits`` cells by exact rank, with nulls first. Rows in the
    same cell are in a deterministic pseudo-random order, so a skewed cell spreads across tasks and shards, and results
    are reproducible. Duplicate rows each get their own slot.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64 or bits > 16:
        raise ValueError(
            "sharding needs a shard, a dimension, and at most 16 bits per dimension and 63 in all"
        )
    point = array(*(_to_sortable_value(documents, name) for name in dimensions))
    key = build_row_key(xxhash64(to_json(point)))
    weight = (
        coalesce(octet_length("text"), lit(0)).cast("long") + 1 if by_bytes else lit(1)
    )
    key_table = build_key_table(documents, key, point=point, weight=weight)
    key_weight = col("weight") * col("repeats")
    n_rows, total_weight = (
        total or 1
        for total in key_table.select(F.sum("repeats"), F.sum(key_weight)).first()
    )

    curve_index = _curve_index(
        _compute_cell_lower_bounds(key_table, len(dimensions), n_rows, bits), bits
    )
    indexed = key_table.select(
        "key", "weight", "repeats", curve_index.alias("curve_index")
    )
    order_by = ["curve_index", "key"]
    ranked = with_prefix_sum(indexed, col("repeats"), order_by).withColumnRenamed(
        "before", "rank"
    )
    ranked = (
        with_prefix_sum(ranked, key_weight, order_by)
        if by_bytes
        else ranked.withColumn("before", col("rank"))
    )
    start_ranks = (
        _shard_start_ranks(ranked, n_shards, total_weight) if by_bytes else None
    )

    def build_columns(entry: Column, duplicate_index: Column) -> dict[str, Column]:
        shard = _shard_for_offset(
            entry["before"] + entry["weight"] * duplicate_index, n_shards, total_weight
        )
        start_rank = (
            get(lit(start_ranks), shard)
            if by_bytes
            else _shard_start_offset(shard, n_shards, total_weight)
        )
        return {
            "curve_index": entry["curve_index"],
            "shard": shard,
            "slot": entry["rank"] + duplicate_index - start_rank,
        }

    return join_key_table(documents, key, ranked, build_columns)


def write_shards(
    sharded: DataFrame, dimensions: Sequence[str], path: str, rows_per_file: int = 0
) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new Parquet directory, partitioned by shard and in curve order.

    A large shard is written by multiple tasks, each covering a contiguous range of slots. Returns one row per ``file``
    with its ``shard``, its row count ``rows`` and the ``min`` and ``max`` of each dimension. The Parquet footers hold
    the same statistics, so Spark can skip files that a filter rules out.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    return written.groupBy(
        written.metadataColumn("_metadata")["file_path"].alias("file"), "shard"
    ).agg(
        count("*").alias("rows"),
        struct(*(F.min(name).alias(name) for name in dimensions)).alias("min"),
        struct(*(F.max(name).alias(name) for name in dimensions)).alias("max"),
    )


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert indices of points with ``bits`` bits per axis (Skilling, "Programming the Hilbert curve")."""
    axes = [np.array(axis, np.int64) for axis in cells]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask

    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are the Gray code of the index.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _to_sortable_value(documents: DataFrame, name: str) -> Column:
    """Convert a dimension to a common struct type that preserves the column's sort order."""
    value = col(name)
    number = lit(0.0)
    label = lit("")
    if isinstance(
        documents.select(name).schema[0].dataType, NumericType | TimestampType
    ):
        number = value.cast("double")
    else:
        number = when(value.isNotNull(), number)
        label = nvl(make_valid_utf8(value.cast("string")), label)
    return struct(nvl(number, lit(float("-inf"))).alias("number"), label.alias("label"))


def _compute_cell_lower_bounds(
    key_table: DataFrame, n_dimensions: int, n_rows: int, bits: int
) -> list[pa.Table]:
    """Return one table per dimension with the minimum value of each non-empty cell, at most ``2 ** bits`` rows each."""
    values = key_table.select(
        "repeats", posexplode("point").alias("dimension", "value")
    )
    counts = values.groupBy("dimension", "value").agg(F.sum("repeats").alias("rows"))
    ranked = with_prefix_sum(counts, col("rows"), ["value"], within=["dimension"])
    midrank_cell = _multiply_divide(
        2 * col("before") + col("rows"), 2**bits, 2 * n_rows
    )
    bounds = (
        ranked.groupBy("dimension", midrank_cell.alias("cell"))
        .agg(F.min("value").alias("value"))
        .toArrow()
    )
    return [
        bounds.filter(bounds["dimension"].to_numpy() == i).sort_by("cell")
        for i in range(n_dimensions)
    ]


def _curve_index(lower_bounds: list[pa.Table], bits: int) -> Column:
    @arrow_udf("bigint")
    def compute_index(*coordinates: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                [_assign_cells(*axis) for axis in zip(lower_bounds, coordinates)], bits
            )
        )

    return compute_index(
        *(get("point", dimension) for dimension in range(len(lower_bounds)))
    )


def _assign_cells(lower_bounds: pa.Table, values: pa.StructArray) -> np.ndarray:
    """Map each value to the cell with the greatest lower bound that does not exceed it."""
    merged = pa.concat_arrays(
        [lower_bounds["value"].combine_chunks().cast(values.type), values]
    )
    order = pc.sort_indices(
        merged, [("number", "ascending"), ("label", "ascending")]
    ).to_numpy()
    cells = np.concatenate(
        [lower_bounds["cell"].to_numpy(), np.zeros(len(values), np.int64)]
    )
    cells[order] = np.maximum.accumulate(cells[order])
    return cells[len(lower_bounds) :]


def _multiply_divide(
    value: Column, numerator: int, denominator: int, extra: int = 0
) -> Column:
    """Compute ``(value * numerator + extra) // denominator`` exactly and without overflow."""
    return call_function(
        "div", value.cast("decimal(19, 0)") * numerator + extra, lit(denominator)
    )


def _shard_for_offset(offset: Column, n_shards: int, total_weight: int) -> Column:
    return _multiply_divide(offset, n_shards, total_weight).cast("int")


def _shard_start_offset(shard: Column, n_shards: int, total_weight: int) -> Column:
    """Return the smallest offset that maps to ``shard``."""
    return _multiply_divide(shard, total_weight, n_shards, extra=n_shards - 1)


def _shard_start_ranks(
    ranked: DataFrame, n_shards: int, total_weight: int
) -> list[int]:
    """Return the rank of each shard's first row. Duplicate rows of one key may span several shards."""
    last_offset = col("before") + col("weight") * (col("repeats") - 1)
    first_shard, last_shard = (
        _shard_for_offset(offset, n_shards, total_weight)
        for offset in (col("before"), last_offset)
    )
    exploded = ranked.withColumn("shard", explode(sequence(first_shard, last_shard)))
    gap_to_start = greatest(
        _shard_start_offset(col("shard"), n_shards, total_weight) - col("before"),
        lit(0),
    )
    start_rank = col("rank") + ceil(gap_to_start / col("weight"))
    start_rank_by_shard = dict(
        exploded.groupBy("shard").agg(F.min(start_rank)).collect()
    )
    return [start_rank_by_shard.get(shard, 0) for shard in range(n_shards)]
