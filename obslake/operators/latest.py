"""Select the latest observations, overall and per key.

Rows are ordered by the stored ``ingested_at`` value, then by the remaining columns in order, with nulls lowest.
This is a total ordering, so batch and streaming jobs select the same row regardless of input order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, row_number, struct

from obslake.functions.readings import all_not_null
from obslake.schema import LOCATION, OBSERVATION_COLUMNS

# Duplicates allowed per row when searching for a cutoff time. Exceeding this affects performance, not correctness.
_EXPECTED_DUPLICATES = 50


def latest(observations: DataFrame, n: int = 1) -> DataFrame:
    """Return the ``n`` latest rows, including duplicates. Only each task's top ``n`` rows are transferred."""
    return (
        observations.select(*OBSERVATION_COLUMNS)
        .orderBy(*_latest_first_order())
        .limit(n)
    )


def get_latest_distinct(observations: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` latest distinct rows with their ``recency_rank``.

    To avoid shuffling the full history, a first pass finds a cutoff time that covers ``n`` distinct rows, and only
    rows at or after the cutoff are deduplicated. If no cutoff is found, all rows are deduplicated.
    """
    df = observations.select(*OBSERVATION_COLUMNS)
    candidates_df = latest(latest(df, n * _EXPECTED_DUPLICATES).distinct(), n)
    non_null_count, cutoff = candidates_df.agg(
        count("ingested_at"), F.min("ingested_at")
    ).first()
    if non_null_count == n:
        df = df.filter(col("ingested_at") >= cutoff)
    recency_rank = row_number().over(Window.orderBy(*_latest_first_order()))
    return latest(df.distinct(), n).select(
        recency_rank.alias("recency_rank"), *OBSERVATION_COLUMNS
    )


def get_latest_per_key(
    observations: DataFrame, keys: Sequence[str] = LOCATION
) -> DataFrame:
    """Return the full latest row per key, excluding null keys. If ``keys`` is empty, return the latest row overall."""
    if not keys:
        return latest(observations)
    sort_key = struct(*(name for name in OBSERVATION_COLUMNS if name not in keys))
    latest_df = (
        observations.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.max(sort_key).alias("newest"))
    )
    return latest_df.select(
        *(name if name in keys else f"newest.{name}" for name in OBSERVATION_COLUMNS)
    )


def _latest_first_order() -> list[Column]:
    return [desc_nulls_last(name) for name in OBSERVATION_COLUMNS]
