"""A small materialized table of the latest observations, so readers can avoid scanning the full history."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from obslake.operators.latest import get_latest_per_key
from obslake.schema import LOCATION, OBSERVATION_COLUMNS, PROCESSED_SCHEMA
from obslake.sources.catalog import register_view
from obslake.sources.scratch import cached
from obslake.sources.versioned import VersionedTable, distinct_partitions

SNAPSHOT_TABLE = "latest"
OVERALL, PER_LOCATION = "overall", "location"
SCOPE_KEYS = {OVERALL: (), PER_LOCATION: LOCATION}

_NUM_BUCKETS = 16
_SNAPSHOT_SCHEMA = StructType([StructField("scope", StringType()), *PROCESSED_SCHEMA])


class Snapshot:
    """The latest observations for each ``scope``: one ``overall``, and one per ``location``.

    Rows are stored under ``path``, hash-bucketed by location. If ``database`` is given, the snapshot is exposed there
    as the ``latest`` view.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str | None = None,
        scopes: Collection[str] = tuple(SCOPE_KEYS),
    ):
        bucket = pmod(F.hash(*LOCATION), lit(_NUM_BUCKETS)).cast("string")
        partition_expr = when(col("scope") == OVERALL, OVERALL).otherwise(bucket)
        self.table = VersionedTable(spark, path, _SNAPSHOT_SCHEMA, partition_expr)
        self.database = database
        self.scopes = scopes

    def read(self, scope: str) -> DataFrame:
        """Return the observations for ``scope`` from the current version."""
        return (
            self.table.read().filter(col("scope") == scope).select(*OBSERVATION_COLUMNS)
        )

    def fold(self, batch_df: DataFrame) -> None:
        """Upsert ``batch_df``, keeping the latest row per key. Only buckets that change are rewritten."""
        latest_per_scope = (
            get_latest_per_key(batch_df, SCOPE_KEYS[scope]).withColumn(
                "scope", lit(scope)
            )
            for scope in self.scopes
        )
        with cached(
            reduce(DataFrame.union, latest_per_scope).withColumn(
                "is_stored", lit(False)
            )
        ) as incoming_df:
            existing_df = self.table.read(
                distinct_partitions(incoming_df, self.table.part)
            ).withColumn("is_stored", lit(True))
            merged_df = (
                incoming_df.unionByName(existing_df)
                .groupBy("scope", when(col("scope") == PER_LOCATION, struct(*LOCATION)))
                .agg(F.max(struct(*OBSERVATION_COLUMNS, "is_stored")).alias("winner"))
                .select("scope", "winner.*")
            )
            if changed_partitions := distinct_partitions(
                merged_df.filter("NOT is_stored"), self.table.part
            ):
                self.table.replace(
                    merged_df.filter(self.table.part.isin(changed_partitions)),
                    changed_partitions,
                )
        self.publish()

    def publish(self) -> None:
        """Point the catalog view at the latest version, if a database is configured."""
        if self.database:
            view_name = f"{self.database}.{SNAPSHOT_TABLE}"
            register_view(
                self.table.spark,
                view_name,
                self.table.folders().values(),
                _SNAPSHOT_SCHEMA,
            )


def upsert_latest(snapshot: Snapshot, batch_df: DataFrame) -> DataFrame:
    """Upsert a batch and return each location's latest row, labeled ``inserted``, ``updated`` or ``kept``."""
    previous_df = snapshot.read(PER_LOCATION).select(
        *LOCATION, struct(*OBSERVATION_COLUMNS).alias("stored")
    )
    snapshot.fold(batch_df)
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") == struct(*OBSERVATION_COLUMNS), "kept")
        .otherwise("updated")
    )
    return (
        snapshot.read(PER_LOCATION)
        .join(previous_df, list(LOCATION), "left")
        .select(*OBSERVATION_COLUMNS, action.alias("action"))
    )
