"""Quarantine invalid objects before the transform, and replay the ones that can be repaired."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from obslake.operators.records import repair_records, split_invalid, with_reason
from obslake.sources import zones
from obslake.sources.scratch import cached
from obslake.sources.tables import read_parquet

REJECTS_SCHEMA = "object_key string, reason string, body string"


class ReplayResult(NamedTuple):
    """All observations recovered so far, and the rejects that remain in quarantine."""

    recovered: DataFrame
    still_invalid: DataFrame


def quarantine_objects(
    objects_df: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Append each object unchanged to either ``valid_path`` or ``quarantine_path``, and return the full quarantine."""
    with cached(with_reason(objects_df).drop("document")) as validated_df:
        valid_df, rejects_df = split_invalid(validated_df)
        zones.append_parquet(valid_df, valid_path)
        return add_to_quarantine(rejects_df, quarantine_path)


def add_to_quarantine(rejects_df: DataFrame, path: str) -> DataFrame:
    """Append rejected objects with their key, reason and original body, and return the full quarantine."""
    zones.set_aside(rejects_df.select("object_key", "reason", "body"), path)
    return read_parquet(rejects_df.sparkSession, [path], REJECTS_SCHEMA)


def replay_quarantine(quarantine_df: DataFrame, recovered_path: str) -> ReplayResult:
    """Append observations from repairable rejects to ``recovered_path``, skipping objects already recovered.

    The quarantine is never modified, so the original body of every reject is preserved.
    """
    spark = quarantine_df.sparkSession
    repaired_df = repair_records(quarantine_df).distinct()
    existing_df = read_parquet(spark, [recovered_path], repaired_df.schema)
    zones.append_parquet(
        repaired_df.join(existing_df, "object_key", "left_anti"), recovered_path
    )
    recovered_df = read_parquet(spark, [recovered_path], repaired_df.schema)
    return ReplayResult(
        recovered_df, quarantine_df.join(recovered_df, "object_key", "left_anti")
    )
