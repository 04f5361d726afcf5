"""Corpus-wide prefix sums, using only built-in Spark functions and no global window.

The computation runs on a narrow *key table* with one row per distinct document. Texts are shuffled only once, when
the results are joined back to them.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from obslake.sources.scratch import materialize


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def build_row_key(*columns: Column) -> Column:
    """Build a null-safe key from the id, text and ``columns``. The same text under different ids gets distinct keys."""
    aliased = (column.alias(f"fact_{i}") for i, column in enumerate(columns))
    return struct(xxhash64("doc_id", "text").alias("digest"), col("doc_id"), *aliased)


def build_key_table(documents: DataFrame, key: Column, **columns: Column) -> DataFrame:
    """Materialize one row per ``key``, with the ``columns`` that the key determines and its row count, ``repeats``."""
    projected = documents.select(
        key.alias("key"), *(column.alias(name) for name, column in columns.items())
    )
    return materialize(
        projected.groupBy(*projected.columns).agg(count("*").alias("repeats")), "ledger"
    )


def with_matching_key_type(
    documents: DataFrame, key: Column, materialized: DataFrame, name: str
) -> DataFrame:
    """Add ``key`` as the column ``name``, cast to the exact type of that column in ``materialized``.

    Materializing makes struct fields nullable. The join would otherwise insert a cast on the key, and could not share
    its shuffle of the texts with a window partitioned by the same key.
    """
    return documents.withColumn(name, key.cast(materialized.schema[name].dataType))


def with_prefix_sum(
    df: DataFrame,
    amount: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each group defined by the ``within`` columns.

    ``order_by`` must not have ties. Rows are range-partitioned evenly, so a large group spans many tasks and only the
    partition totals are combined. The partitions are materialized because Spark would sample different range
    boundaries on recomputation.
    """
    grouped = df.withColumns({"_group": struct(*within or [lit(0)]), "_amount": amount})
    ranges = grouped.repartitionByRange(*within, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranges = materialize(ranges, "ranges")

    def sum_preceding(window) -> Column:
        return coalesce(
            F.sum("_amount").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    totals = ranges.groupBy("_group", "_range").agg(F.sum("_amount").alias("_amount"))
    offsets = totals.select(
        "_group",
        "_range",
        sum_preceding(Window.partitionBy("_group").orderBy("_range")).alias("_start"),
    )
    prefix_sum = col("_start") + sum_preceding(
        Window.partitionBy("_group", "_range").orderBy(*order_by)
    )
    return ranges.join(offsets, ["_group", "_range"]).select(
        *df.columns, prefix_sum.alias("before")
    )


def join_key_table(
    documents: DataFrame,
    key: Column,
    key_table: DataFrame,
    columns_fn: Callable[[Column, Column], dict[str, Column]],
) -> DataFrame:
    """Join ``key_table`` to the documents and add the columns returned by ``columns_fn(entry, duplicate_index)``.

    ``entry`` is the matching key table row as a struct, and ``duplicate_index`` numbers rows with the same key from 0.
    """
    key_name = temp_column_name()
    entry_name = temp_column_name()
    entries = key_table.select(
        col("key").alias(key_name),
        struct(*key_table.drop("key").columns).alias(entry_name),
    )
    duplicate_index = (
        row_number().over(Window.partitionBy(key_name).orderBy(key_name)) - 1
    )
    joined = with_matching_key_type(documents, key, entries, key_name).join(
        entries, key_name
    )
    return joined.withColumns(columns_fn(col(entry_name), duplicate_index)).drop(
        key_name, entry_name
    )
