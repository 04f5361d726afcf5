"""``foreachBatch`` helpers that keep writes idempotent when micro-batches are replayed."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from obslake.sources import files
from obslake.sources.scratch import cached
from obslake.sources.tables import read_parquet
from obslake.sources.versioned import (
    PART_COLUMN,
    VersionedTable,
    in_parts,
    distinct_partitions,
)


class BatchAttempt(NamedTuple):
    """One attempt to process a micro-batch. A replayed batch has the same rows and the same ``tag``.

    ``replays_since`` is None on the first attempt. On a replay it is the start time of the first attempt, in
    milliseconds according to the storage system's clock.
    """

    tag: str
    replays_since: int | None

    def unwritten(
        self, rows: DataFrame, read_since: Callable[[int], DataFrame]
    ) -> DataFrame:
        """Return the ``rows`` that no earlier attempt appended to the target, whose recent files ``read_since`` reads.

        This gives a plain append exactly-once semantics, with no overhead unless the batch is replayed. Spark's file
        sink would allow only one output, and would hide other writers' files from readers of the directory.
        """
        if self.replays_since is None:
            return rows
        return rows.exceptAll(read_since(self.replays_since).select(*rows.columns))

    def unwritten_in(self, rows: DataFrame, path: str) -> DataFrame:
        """Apply :meth:`unwritten` with the Parquet directory at ``path`` as the target."""
        return self.unwritten(
            rows,
            lambda since: read_parquet(rows.sparkSession, [path], rows.schema, since),
        )


def for_each_batch(
    stream_df: DataFrame,
    progress: str,
    handler: Callable[[DataFrame, BatchAttempt], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, attempt)``. ``progress`` must use the same storage as the outputs."""
    # Spark logs a batch's offsets before it runs the batch, so only the last one logged can be replayed.
    offsets_dir = f"{progress}/checkpoint/offsets"
    logged_ids = (
        int(path.rpartition("/")[2])
        for path in files.glob_paths(stream_df.sparkSession, f"{offsets_dir}/[0-9]*")
    )
    last_batch_id = max(logged_ids, default=None)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        first_attempt_at = (
            files.modified_at(batch_df.sparkSession, f"{offsets_dir}/{batch_id}")
            if batch_id == last_batch_id
            else None
        )
        handler(batch_df, BatchAttempt(f"{query_id}-{batch_id}", first_attempt_at))

    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{progress}/checkpoint").start()


@contextmanager
def first_sightings(
    rows: DataFrame, progress: str, tag: str, keys: Sequence[str], part: Column
) -> Iterator[DataFrame]:
    """Yield ``rows`` with an ``is_new`` flag for keys not seen in any batch other than ``tag``.

    ``rows`` must be unique by ``keys``. Seen keys are stored partitioned by ``part``, which must be derived from the
    keys. A batch reads only its own partitions and first semi-joins them to its keys, so that a small batch never
    shuffles the stored state.
    """
    state_path = f"{progress}/seen"
    partition_dirs = [
        f"{state_path}/{PART_COLUMN}={value}"
        for value in distinct_partitions(rows, part)
    ]
    seen_df = read_parquet(
        rows.sparkSession,
        partition_dirs,
        rows.select(*keys, lit(tag).alias("batch")).schema,
    )
    seen_df = seen_df.filter(col("batch") != tag)
    # Deduplicate because a replayed batch may have recorded its keys twice.
    seen_df = seen_df.join(
        rows, null_safe_join_condition(seen_df, rows, keys), "left_semi"
    ).distinct()
    joined_df = rows.join(
        seen_df, null_safe_join_condition(rows, seen_df, keys), "left"
    )
    with cached(
        joined_df.select(
            *(rows[name] for name in rows.columns), isnull("batch").alias("is_new")
        )
    ) as flagged_df:
        yield flagged_df
        new_keys_df = in_parts(
            flagged_df.filter("is_new").select(*keys, lit(tag).alias("batch")), part
        )
        new_keys_df.write.mode("append").partitionBy(PART_COLUMN).parquet(state_path)


def merge_partial_aggregates(
    table: VersionedTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    tag: str,
    maxima: Sequence[str] = (),
) -> None:
    """Merge partial aggregates into the table by ``keys``, unless the batch ``tag`` is already committed.

    Columns in ``maxima`` keep the maximum value; all others are summed. Only the affected partitions are rewritten.
    """
    if table.version().tag == tag or not (
        partitions := distinct_partitions(updates_df, table.part)
    ):
        return
    aggregations = [
        (F.max if name in maxima else F.sum)(name).alias(name)
        for name in updates_df.columns
        if name not in keys
    ]
    table.replace(
        table.read(partitions)
        .unionByName(updates_df)
        .groupBy(*keys)
        .agg(*aggregations),
        partitions,
        tag,
    )


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> Column:
    """Build a null-safe equi-join condition on ``columns``."""
    return reduce(and_, (left[name].eqNullSafe(right[name]) for name in columns))
