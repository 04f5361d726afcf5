"""Skew-aware join of per-key attributes onto a DataFrame with hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    spark_partition_id,
    struct,
    when,
)

from obslake.functions.readings import all_not_null

MAX_HOT_KEYS = 1_000


def join_with_hot_key_broadcast(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    weight: str,
    busiest: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left join ``lookup_df``, which has one narrow row per key and the key's row count in column ``weight``.

    Only the ``busiest`` most frequent keys are broadcast, which bounds the broadcast size, and their rows are
    salted across partitions. Every other key holds less than ``1 / busiest`` of the rows and uses a regular join.
    ``lookup_df`` is read twice.
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    hot_df = (
        lookup_df.orderBy(desc(weight), *keys)
        .limit(busiest)
        .select(*keys, struct(*value_cols).alias("_heavy"))
    )
    # Avoid a literal here: constant folding would remove the salt from the join keys.
    key_salt = F.hash(*keys)
    regular_df = lookup_df.select(
        *keys, key_salt.alias("_salt"), struct(*value_cols).alias("_light")
    )
    # The partition ID spreads out exact duplicates. Rows with a null key never match, so they can be salted too.
    row_salt = F.hash(*df.columns, spark_partition_id())
    salt = when(col("_heavy").isNull() & all_not_null(keys), key_salt).otherwise(
        row_salt
    )
    return (
        df.join(broadcast(hot_df), list(keys), "left")
        .withColumn("_salt", salt)
        .join(regular_df, [*keys, "_salt"], "left")
        .select(*df.columns, coalesce("_heavy", "_light").alias("_facts"))
        .select(*df.columns, "_facts.*")
    )
