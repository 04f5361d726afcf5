"""Zone maintenance jobs. Each writes to a new directory and validates the output; existing files are never modified."""

import logging
import uuid
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    map_entries,
    raise_error,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

from obslake.errors import LakeError, RowCountMismatch, TypeConflict
from obslake.functions.documents import is_object
from obslake.operators.records import with_parsed_json
from obslake.schema import (
    DATE_PARTS,
    LOCATION,
    METRICS,
    PROCESSED_SCHEMA,
    with_date_partition_fields,
)
from obslake.sources import catalog, files, zones
from obslake.sources.listing import read_parquet_footers
from obslake.sources.scratch import materialize, stored
from obslake.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

_NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double"}
# Integers above this may lose precision when cast to double.
_MAX_EXACT_INTEGER = 2**53


class _FooterSummary(NamedTuple):
    """A zone's files grouped by schema, their total row count (``rows``), and a ``digest`` of the file listing."""

    groups: dict[tuple[tuple[str, str], ...], list[str]]
    rows: int
    digest: str


def compact_objects(
    objects_df: DataFrame, zone_path: str, unreadable_path: str
) -> DataFrame:
    """Compact dated single-record objects into a few JSON Lines files per day, and return daily reconciliation counts.

    Identical bodies within a day are treated as retried uploads: one is ``packed`` and the rest are ``duplicates``.
    Bodies that are not JSON objects count as ``unreadable`` and are written unchanged to ``unreadable_path``.
    """
    spark = objects_df.sparkSession
    # Null the key of readable bodies so the groupBy deduplicates them. Unreadable objects keep theirs and stay distinct.
    keyed_df = with_parsed_json(objects_df).select(
        *DATE_PARTS,
        "body",
        when(~is_object("document"), col("object_key")).alias("object_key"),
    )
    with stored(
        keyed_df.groupBy(*keyed_df.columns).agg(count("*").alias("copies")), "bodies"
    ) as bodies_df:
        zones.write_raw_bodies(
            bodies_df.filter("object_key IS NULL"), zone_path, "create", gather=True
        )
        zones.set_aside(
            bodies_df.filter("object_key IS NOT NULL").select("object_key", "body"),
            unreadable_path,
        )
        expected_counts = bodies_df.groupBy(*DATE_PARTS).agg(
            F.sum("copies").alias("objects"),
            expr("sum(if(object_key IS NULL, copies - 1, 0))").alias("duplicates"),
            expr("sum(if(object_key IS NULL, 0, copies))").alias("unreadable"),
        )
        written_counts = (
            zones.read_raw_bodies(spark, zone_path)
            .groupBy(*DATE_PARTS)
            .agg(count("*").alias("packed"))
        )
        reconciliation_df = materialize(
            expected_counts.join(written_counts, list(DATE_PARTS), "full").fillna(0),
            "compaction",
        )
    if mismatch := reconciliation_df.filter(
        "objects != packed + duplicates + unreadable"
    ).first():
        raise RowCountMismatch(
            f"the packed zone {zone_path} does not add up: {mismatch}"
        )
    return reconciliation_df.select(
        *DATE_PARTS, "objects", "packed", "duplicates", "unreadable"
    )


def dedupe_table(spark: SparkSession, table: str, clean_path: str) -> DataFrame:
    """Deduplicate a cataloged zone, and return its distinct rows with their occurrence counts in ``copies``.

    The table is repointed to ``clean_path`` only after the output row count is verified, and only if the original zone
    has gained no rows in the meantime. If the job fails midway, readers continue to see the original zone.
    """
    table_df = catalog.open_table(spark, table)
    counts_df = materialize(
        table_df.groupBy(*table_df.columns).agg(count("*").alias("copies")), "copies"
    )
    deduped_df = counts_df.drop("copies")
    zones.write_partitioned(deduped_df, clean_path, "create", gather=True)
    distinct_count, total_count = counts_df.agg(
        count("*"), zeroifnull(F.sum("copies"))
    ).first()
    _expect_rows(
        spark.read.schema(deduped_df.schema).parquet(clean_path),
        distinct_count,
        clean_path,
    )
    _expect_rows(catalog.open_table(spark, table), total_count, table)
    catalog.repoint_table(spark, table, clean_path)
    return counts_df


def unify_types(
    spark: SparkSession,
    path: str,
    unified_path: str,
    column: str,
    schema: StructType = PROCESSED_SCHEMA,
) -> DataFrame:
    """Rewrite a zone with inconsistent column types to a single ``schema``, and return the rewritten data.

    Source types are read from the Parquet footers. ``stored_type`` is the type of ``column`` in each row's source file.
    """
    footers = _read_footers(spark, path)
    if extra_cols := {
        name for file_schema in footers.groups for name, _ in file_schema
    } - {*schema.names, "stored_type"}:
        raise LakeError(
            f"files in {path} have the columns {sorted(extra_cols)}, which the rewrite would lose"
        )
    return _rewrite_with_schema(
        spark, path, footers, unified_path, schema, traced=column
    )


def crawl_mixed_type_zone(
    spark: SparkSession, database: str, path: str, name: str = "processed"
) -> DataFrame:
    """Catalog a zone whose files may mix integer and double types for a column, so that SQL can read every row.

    If they do, the table points to a copy under ``path/_unified`` with those columns, like the observation metrics,
    stored as doubles. The copy is rebuilt only when the zone's files change. Any other conflict raises ``TypeConflict``
    before anything is written. Returns each column's types and counts, queried through the registered table.
    """
    footers = _read_footers(spark, path)
    found = defaultdict(set)
    for column, stored_type in (
        pair for file_schema in sorted(footers.groups) for pair in file_schema
    ):
        found[column].add(stored_type)
    schema = StructType(
        [
            StructField(column, _common_type(column, types))
            for column, types in found.items()
        ]
    )

    location = path
    if any(found[field.name] != {field.dataType.simpleString()} for field in schema):
        marker_path = f"{path}/_unified/{footers.digest}.txt"
        if not files.exists(spark, marker_path):
            attempt_id = uuid.uuid4().hex
            _rewrite_with_schema(
                spark, path, footers, f"{path}/_unified/{attempt_id}", schema
            )
            files.write_note(spark, marker_path, attempt_id)
        location = f"{path}/_unified/{files.read_text_file(spark, marker_path)}"
    by_day = zones.is_date_partitioned(spark, path)
    table = catalog.register_table(
        spark, database, location, "parquet", schema or PROCESSED_SCHEMA, by_day, name
    )
    return _describe_columns(catalog.open_table(spark, table), found)


def _read_footers(spark: SparkSession, path: str) -> _FooterSummary:
    """Summarize a zone's Parquet footers. File names are collected to the driver, as planning any scan would require."""
    paths_by_schema = defaultdict(list)
    with stored(read_parquet_footers(spark, path), "footers") as footers:
        for file_path, file_schema in footers.select(
            "source_file", map_entries("stored_types")
        ).toLocalIterator():
            paths_by_schema[tuple(map(tuple, file_schema))].append(file_path)
        digest = F.hex(bit_xor(xxhash64("source_file", "written_at", "row_count")))
        return _FooterSummary(
            paths_by_schema,
            *footers.agg(zeroifnull(F.sum("row_count")), digest).first(),
        )


def _common_type(column: str, types: set[str]) -> DataType:
    if len(types) > 1:
        log.warning("column %s is stored as %s", column, " and ".join(sorted(types)))
    if types <= _NUMERIC_TYPES and (len(types) > 1 or column in (*LOCATION, *METRICS)):
        return DoubleType()
    if len(types) > 1:
        raise TypeConflict(
            f"column {column} is stored as {' and '.join(sorted(types))}, which no one type can hold"
        )
    return DataType.fromDDL(*types)


def _rewrite_with_schema(
    spark: SparkSession,
    path: str,
    footers: _FooterSummary,
    target: str,
    schema: StructType,
    traced: str | None = None,
) -> DataFrame:
    """Read each group of files with its own schema, cast to ``schema``, and write the union to ``target``."""
    by_day = zones.is_date_partitioned(spark, path)
    output_schema = StructType(
        [*schema, *([StructField("stored_type", StringType())] if traced else [])]
    )
    output_schema = (
        with_date_partition_fields(output_schema) if by_day else output_schema
    )
    group_dfs = [create_small_dataframe(spark, [], output_schema)]
    for column_types, paths in footers.groups.items():
        file_schema = StructType(
            [
                StructField(name, DataType.fromDDL(type_ddl))
                for name, type_ddl in column_types
            ]
        )
        group_df = (
            spark.read.schema(
                with_date_partition_fields(file_schema) if by_day else file_schema
            )
            .option("basePath", path)
            .parquet(*paths)
        )
        cast_cols = [
            _cast_losslessly(field, dict(column_types).get(field.name))
            for field in schema
        ]
        stored_type_cols = (
            [lit(dict(column_types).get(traced)).cast("string")] if traced else []
        )
        group_dfs.append(
            group_df.select(
                *cast_cols, *stored_type_cols, *(DATE_PARTS if by_day else ())
            )
        )
    zones.write_partitioned(reduce(DataFrame.union, group_dfs), target, "create")
    rewritten_df = spark.read.schema(output_schema).parquet(target)
    _expect_rows(rewritten_df, footers.rows, target)
    return rewritten_df


def _cast_losslessly(field: StructField, stored_type: str | None) -> Column:
    """Cast to the field's type, with null for a missing column. Fails if a bigint could lose precision as a double."""
    value = col(catalog.quote_column(field.name)) if stored_type else lit(None)
    if stored_type == "bigint" and field.dataType == DoubleType():
        too_large = ~value.between(-_MAX_EXACT_INTEGER, _MAX_EXACT_INTEGER)
        value = when(
            too_large, raise_error(f"{field.name} holds an integer that no double can")
        ).otherwise(value)
    return value.cast(field.dataType)


def _describe_columns(table: DataFrame, found: dict[str, set[str]]) -> DataFrame:
    column_stats = [
        struct(
            lit(column).alias("field_path"),
            lit(",".join(sorted(found.get(column, ())))).alias("stored_types"),
            lit(data_type).alias("data_type"),
            count("*").alias("table_rows"),
            count(catalog.quote_column(column)).alias("filled_rows"),
            count_distinct(catalog.quote_column(column)).alias("distinct_values"),
        )
        for column, data_type in table.drop(*DATE_PARTS).dtypes
    ]
    return (
        table.agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .filter("stored_types != ''")
    )


def _expect_rows(df: DataFrame, expected_count: int, name: str) -> None:
    if (actual_count := df.count()) != expected_count:
        raise RowCountMismatch(
            f"{name} holds {actual_count} rows instead of {expected_count}"
        )
