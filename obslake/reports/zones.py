"""Zone audit reports: storage inventory, schema drift, and records lost or duplicated by the transform."""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    first,
    inline,
    lit,
    pandas_udf,
    pmod,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    unix_seconds,
    when,
)

from obslake.functions.documents import is_object
from obslake.functions.layout import filed_under, extract_partition_values
from obslake.functions.times import (
    DAY,
    REFRESH_MINUTE,
    next_run_time,
    parse_instant,
    utc_date,
)
from obslake.operators.records import (
    filter_partitioned_objects,
    flatten,
    with_parsed_json,
)
from obslake.schema import DATE_PARTS, LOCATION, OBSERVATION_COLUMNS
from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def inventory(listing: DataFrame) -> DataFrame:
    """Aggregate file counts and sizes per folder from ``object_key``, ``size_bytes`` and ``landed_at``."""
    folder = regexp_extract("object_key", r"(?s)\A(.*)/", 1)
    return (
        listing.groupBy(folder.alias("folder"))
        .agg(
            count("*").alias("objects"),
            expr("count_if(size_bytes = 0)").alias("empty_objects"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").cast("long").alias("largest_bytes"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .selectExpr(
            "folder", "substring_index(folder, '/', 1) AS zone", "* EXCEPT (folder)"
        )
    )


def partition_sizes(partitions: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the file count and total bytes of each table partition, based on the zone's file listing."""
    sizes = (
        listing.withColumns(extract_partition_values("object_key"))
        .groupBy(*DATE_PARTS)
        .agg(count("*").alias("files"), F.sum("size_bytes").alias("total_bytes"))
    )
    return partitions.join(sizes, list(DATE_PARTS), "left").fillna(0)


def refresh_worklist(
    listing: DataFrame, prefix: str = "raw", run_minute: int = REFRESH_MINUTE
) -> DataFrame:
    """For each hourly run, count the objects added to each date partition since the previous run.

    These are the partitions the run must refresh. With late-arriving data, they can be much older than the run date.
    """
    return (
        filter_partitioned_objects(listing, prefix)
        .groupBy(next_run_time("landed_at", run_minute).alias("run_at"), *DATE_PARTS)
        .agg(count("*").alias("new_objects"))
    )


def schema_drift(objects: DataFrame) -> DataFrame:
    """Return the object count and the first and last landing date for each field path and JSON type.

    Objects are grouped by the schema Spark infers for them, so only one example per schema is parsed in Python.
    """
    # Strip decimal precision and scale, which would inflate the number of distinct schemas.
    # Quoted field names are matched so that they stay intact.
    normalized_schema = regexp_replace(
        schema_of_variant("document"), r"(`[^`]*`)|\(\d+,\d+\)", "$1"
    )
    typed_paths_udf = pandas_udf(
        _extract_typed_paths, "array<struct<field_path: string, json_type: string>>"
    )
    return (
        with_parsed_json(objects)
        .where(is_object("document"))
        .groupBy(normalized_schema)
        .agg(
            first("body").alias("example"),
            count("*").alias("objects"),
            F.min("landed_at").alias("first_at"),
            F.max("landed_at").alias("last_at"),
        )
        .select(inline(typed_paths_udf("example")), "objects", "first_at", "last_at")
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("objects").alias("objects"),
            utc_date(F.min("first_at")).alias("first_day"),
            utc_date(F.max("last_at")).alias("last_day"),
        )
    )


def misfiled_records(raw: DataFrame) -> DataFrame:
    """Return raw records whose date partition does not match their timestamp, with the likely ``cause``.

    The cause is ``midnight`` when the timestamp is in the last second of a day and the partition is the next day.
    """
    in_last_second = pmod(unix_seconds("instant"), DAY) == DAY - 1
    in_next_day_partition = col("filed_under") == date_add("belongs_to", 1).cast(
        "string"
    )
    return (
        flatten(raw.withColumn("filed_under", filed_under()), keep=["filed_under"])
        .withColumn("instant", parse_instant(col("ingested_at")))
        .withColumn("belongs_to", utc_date("instant"))
        .where("filed_under != string(belongs_to)")
        .withColumn(
            "cause",
            when(in_last_second & in_next_day_partition, "midnight").otherwise("other"),
        )
        .select("ingested_at", *LOCATION, "filed_under", "belongs_to", "cause")
    )


def reconcile(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Count observations found only in raw, only in processed or in both, plus extra duplicates in processed.

    Counts are grouped by the date prefix of the ``ingested_at`` string. The inputs are unioned and aggregated
    rather than joined, so duplicates and nulls need no special handling.
    """
    combined = flatten(raw).withColumn("is_raw", lit(True))
    combined = combined.unionByName(
        processed.select(*OBSERVATION_COLUMNS, lit(False).alias("is_raw"))
    )
    return (
        combined.groupBy(*OBSERVATION_COLUMNS)
        .agg(expr("count_if(is_raw) AS raw"), expr("count_if(NOT is_raw) AS processed"))
        .groupBy(expr("coalesce(left(ingested_at, 10), '') AS day_text"))
        .agg(
            expr("sum(raw) AS raw_rows"),
            expr("sum(processed) AS processed_rows"),
            expr("count_if(processed = 0) AS only_raw"),
            expr("count_if(raw = 0) AS only_processed"),
            expr("count_if(raw > 0 AND processed > 0) AS in_both"),
            expr(
                "sum(if(raw > 0 AND processed > raw, processed - raw, 0)) AS surplus_copies"
            ),
        )
    )


def _extract_typed_paths(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda body: sorted(set(_walk_json(json.loads(body)))))


def _walk_json(document: dict) -> Iterator[tuple[str, str]]:
    stack = [("", document)]
    while stack:
        prefix, fields = stack.pop()
        for name, value in fields.items():
            # JSON escapes can produce lone surrogates, which UTF-8 cannot encode.
            path = prefix + name.encode("utf-8", "replace").decode("utf-8")
            yield path, _JSON_TYPES.get(type(value), "number")
            if isinstance(value, dict):
                stack.append((f"{path}.", value))
