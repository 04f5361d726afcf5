"""Warehouse load jobs that append to the catalog table or upsert into it by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from obslake.functions.readings import all_not_null
from obslake.functions.times import parse_instant
from obslake.operators.records import (
    split_invalid,
    to_warehouse_schema,
    validate_and_flatten,
    keep_body_for_rejects,
)
from obslake.operators.skew import join_with_hot_key_broadcast
from obslake.plans.quarantine import add_to_quarantine
from obslake.schema import LOCATION, METRICS, OBSERVATION_COLUMNS
from obslake.sources import zones
from obslake.sources.scratch import cached, stored
from obslake.sources.versioned import utc_day
from obslake.sources.warehouse import (
    append_to_warehouse,
    create_warehouse,
    distinct_utc_days,
    read_warehouse,
    replace_days,
)

MERGE_KEY = ["ingested_at", *LOCATION]


def load_objects(objects_df: DataFrame, table: str, quarantine_path: str) -> None:
    """Append valid objects with a parseable timestamp to the table, and quarantine the rest."""
    create_warehouse(objects_df.sparkSession, table)
    reason = coalesce("reason", when(col("ingested_at").isNull(), "unreadable_time"))
    typed_df = to_warehouse_schema(
        validate_and_flatten(objects_df.select("object_key", "body"))
    ).withColumn("reason", reason)
    with cached(keep_body_for_rejects(typed_df)) as validated_df:
        valid_df, rejects_df = split_invalid(validated_df)
        add_to_quarantine(rejects_df, quarantine_path)
        append_to_warehouse(valid_df, table)


def load_processed(spark: SparkSession, path: str, table: str) -> None:
    """Append every row of a processed zone to the table. Unparseable timestamps become null."""
    create_warehouse(spark, table)
    append_to_warehouse(to_warehouse_schema(zones.scan_processed(spark, path)), table)


def merge_processed(
    processed_df: DataFrame, table: str, rejects_path: str
) -> DataFrame:
    """Upsert processed rows by timestamp and location, and return the full table with each row's ``action``.

    The top-ranked source row per key is ``inserted``, or marked ``replaced`` if it overwrites the key's existing rows.
    Other existing rows are ``kept``. Only the days present in the source are read and rewritten, in one atomic commit.
    Source rows without a valid merge key are appended to ``rejects_path``.
    """
    spark = processed_df.sparkSession
    has_key = all_not_null(["instant", *LOCATION])
    create_warehouse(spark, table)
    with cached(
        processed_df.withColumn("instant", parse_instant(col("ingested_at")))
    ) as parsed_df:
        zones.set_aside(parsed_df.filter(~has_key).drop("instant"), rejects_path)
        source_df = parsed_df.filter(has_key).withColumn("ingested_at", col("instant"))
        days = distinct_utc_days(source_df)
        target_df = read_warehouse(spark, table, days)
        with stored(
            _compute_changes_by_key(target_df, source_df), "merge"
        ) as changes_df:
            labelled_df = join_with_hot_key_broadcast(
                target_df, changes_df.drop("winner"), MERGE_KEY, weight="stored_rows"
            )
            unchanged_df = (
                labelled_df.fillna({"action": "kept"})
                .filter("action = 'kept'")
                .select(*OBSERVATION_COLUMNS, "action")
            )
            upserts_df = changes_df.filter("action != 'kept'").select(
                *MERGE_KEY, "winner.*", "action"
            )
            merged_df = replace_days(unchanged_df.unionByName(upserts_df), table, days)
    other_days_df = read_warehouse(spark, table).filter(
        ~utc_day("ingested_at").isin(days)
    )
    return merged_df.unionByName(other_days_df.withColumn("action", lit("kept")))


def _compute_changes_by_key(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return each key's target row count (``stored_rows``), top-ranked source row (``winner``) and merge ``action``.

    Unchanged keys are included only if they have duplicates, so that the skew join can salt large groups.
    """
    action_sql = "CASE WHEN winner IS NULL THEN 'kept' WHEN stored_rows > 0 THEN 'replaced' ELSE 'inserted' END"
    return (
        source_df.select(*MERGE_KEY, struct(*METRICS).alias("offered"))
        .unionByName(target_df.select(*MERGE_KEY), allowMissingColumns=True)
        .groupBy(*MERGE_KEY)
        .agg(
            expr("count_if(offered IS NULL) AS stored_rows"),
            F.max("offered").alias("winner"),
        )
        .filter("winner IS NOT NULL OR stored_rows > 1")
        .withColumn("action", expr(action_sql))
    )
