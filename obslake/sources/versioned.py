"""Versioned Parquet tables with atomic updates.

A table is partitioned, for example by hour, day or hash bucket. A commit writes the affected partitions to a new
directory, then a small manifest that maps every partition to its current directory. Readers use the latest manifest,
so they always see a consistent snapshot, and the cost of a commit depends on the affected partitions rather than on
the length of the history. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, lit, lpad, pmod
from pyspark.sql.types import StructType

from obslake.errors import LakeError
from obslake.functions.times import epoch_hour, utc_date
from obslake.sources import files
from obslake.sources.tables import create_small_dataframe

PART_COLUMN = "part"
RETAINED_VERSIONS = 3
# Name of the single partition of an unpartitioned table.
UNPARTITIONED_PART = "whole"

_UNDATED_PART = "undated"


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC day of a timestamp as a partition value, such as ``2026-01-06``."""
    return coalesce(utc_date(timestamp_col).cast("string"), lit(_UNDATED_PART))


def utc_hour(timestamp_col: str) -> Column:
    """Return the UTC hour of a timestamp as a partition value, such as ``2026-01-06T09``."""
    return concat_ws(
        "T",
        utc_day(timestamp_col),
        lpad(pmod(epoch_hour(timestamp_col), 24).cast("string"), 2, "0"),
    )


def distinct_partitions(df: DataFrame, part: Column) -> list[str]:
    """Collect the distinct partition values in ``df``. The date range or bucket count bounds the result size."""
    return sorted(value for (value,) in df.select(part).distinct().collect())


def in_parts(df: DataFrame, part: Column, name: str = PART_COLUMN) -> DataFrame:
    """Add the partition column ``name`` and rebalance by it to spread the data evenly across write tasks."""
    return df.withColumn(name, part).hint("rebalance", name)


class Version(NamedTuple):
    """A table version: the directory of each partition and the tag of the commit that created it."""

    number: int
    folders: dict[str, str]
    tag: str | None


class VersionedTable:
    """A versioned table under ``root``, optionally partitioned by the string expression ``part``.

    The table is empty until the first write. The last ``kept_versions`` versions remain readable. Each instance deletes
    the files it wrote for older versions, so a running job's storage stays bounded. Files from earlier runs are never
    deleted; see :meth:`superseded_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        part: Column | None = None,
        kept_versions: int = RETAINED_VERSIONS,
    ):
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.part = part
        self.kept_versions = max(kept_versions, 1)
        # Maps each version written by this instance to its data directory and its remaining partition directories.
        self._written: dict[int, tuple[str, set[str]]] = {}

    def version(self) -> Version:
        """Return the latest committed version."""
        manifest = files.last_glob_match(self.spark, f"{self.root}/versions/*.json")
        return (
            self._load(int(manifest.removesuffix(".json")))
            if manifest
            else Version(0, {}, None)
        )

    def versions_after(self, version_number: int) -> list[Version]:
        """Return the versions committed after ``version_number``."""
        return [
            self._load(number)
            for number in range(max(version_number, 0) + 1, self.version().number + 1)
        ]

    def folders(self) -> dict[str, str]:
        """Return the current directory of each partition."""
        return {
            part: f"{self.root}/{directory}"
            for part, directory in self.version().folders.items()
        }

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to ``parts``. Later commits do not affect the result."""
        partition_dirs = self.folders()
        paths = [
            partition_dirs[part]
            for part in (partition_dirs if parts is None else set(parts))
            if part in partition_dirs
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        parts: Collection[str] | None = None,
        tag: str | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``. Those with no rows in ``df`` are emptied."""
        current = self.version()
        retained_dirs = (
            {}
            if parts is None
            else {
                part: current.folders[part]
                for part in current.folders.keys() - set(parts)
            }
        )
        data_dir = f"data/{current.number + 1:012d}-{uuid.uuid4().hex}"
        written_dirs = self._write(df.select(*self.schema.names), data_dir, parts or ())
        if unexpected_parts := sorted(written_dirs.keys() & retained_dirs.keys()):
            raise LakeError(
                f"the rows reach into parts that were not to be replaced: {unexpected_parts}"
            )
        new_version = Version(current.number + 1, retained_dirs | written_dirs, tag)
        files.write_note(
            self.spark,
            self._note(new_version.number),
            json.dumps(new_version._asdict()),
        )
        self._written[new_version.number] = data_dir, set(written_dirs.values())
        self._remove_own_superseded(new_version.number - self.kept_versions)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> list[str]:
        """Upsert ``updates_df``, replacing all stored rows with matching keys, and return the rewritten partitions.

        The keys must determine a row's partition. ``updates_df`` is evaluated more than once.
        """
        parts = distinct_partitions(updates_df, self.part)
        unchanged_df = self.read(parts).join(
            updates_df.select(*keys), list(keys), "left_anti"
        )
        self.replace(unchanged_df.unionByName(updates_df), parts)
        return parts

    def superseded_folders(self) -> list[str]:
        """List directories from earlier or failed runs that no retained version references, for the retention job."""
        expired_version = self.version().number - self.kept_versions
        data_root = files.qualify_path(self.spark, f"{self.root}/data")
        paths = files.glob_paths(
            self.spark,
            f"{data_root}/*" if self.part is None else f"{data_root}/*/{PART_COLUMN}=*",
        )
        expired_dirs = {
            f"data{path.removeprefix(data_root)}"
            for path in paths
            if path < f"{data_root}/{expired_version + 1:012d}"
        }
        return sorted(
            f"{self.root}/{directory}"
            for directory in expired_dirs - self._used_after(expired_version)
        )

    def _note(self, version_number: int) -> str:
        return f"{self.root}/versions/{version_number:012d}.json"

    def _load(self, version_number: int) -> Version:
        return Version(
            **json.loads(files.read_text_file(self.spark, self._note(version_number)))
        )

    def _used_after(self, version_number: int) -> set[str]:
        return {
            directory
            for version in self.versions_after(version_number)
            for directory in version.folders.values()
        }

    def _write(
        self, df: DataFrame, data_dir: str, expected_parts: Collection[str]
    ) -> dict[str, str]:
        path = f"{self.root}/{data_dir}"
        if self.part is None:
            df.write.parquet(path)
            return {UNPARTITIONED_PART: data_dir}
        in_parts(df, self.part).write.partitionBy(PART_COLUMN).parquet(path)
        written_parts = {
            match.rpartition("=")[2]
            for match in files.glob_paths(self.spark, f"{path}/{PART_COLUMN}=*")
        }
        files.make_folders(
            self.spark,
            *(
                f"{path}/{PART_COLUMN}={part}"
                for part in set(expected_parts) - written_parts
            ),
        )
        return {
            part: f"{data_dir}/{PART_COLUMN}={part}"
            for part in written_parts.union(expected_parts)
        }

    def _remove_own_superseded(self, expired_version: int) -> None:
        if expired_version not in self._written:
            return
        referenced_dirs = self._used_after(expired_version)
        files.remove_owned_path(self.spark, self._note(expired_version))
        for number in [number for number in self._written if number <= expired_version]:
            data_dir, partition_dirs = self._written.pop(number)
            if partition_dirs & referenced_dirs:
                self._written[number] = data_dir, partition_dirs & referenced_dirs
            for unused_dir in (
                partition_dirs - referenced_dirs
                if partition_dirs & referenced_dirs
                else [data_dir]
            ):
                files.remove_owned_path(self.spark, f"{self.root}/{unused_dir}")
