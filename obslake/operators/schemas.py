"""Infer the schema of a zone and compare it with the catalog schema."""

import logging
import re
from collections.abc import Collection, Mapping
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from obslake.errors import TypeConflict
from obslake.operators.records import with_reason
from obslake.schema import DATE_PARTS

log = logging.getLogger(__name__)

_NUMERIC_TYPES = (LongType(), DoubleType())


class InferredSchema(NamedTuple):
    """A schema inferred from raw records, with counts of the valid ``records`` used and the invalid ones ``skipped``."""

    schema: StructType
    records: int
    skipped: int


class FieldChange(NamedTuple):
    """How a field in the data files differs from the catalog: added, missing, changed or unchanged."""

    field_path: str
    change: str
    old_type: str | None
    new_type: str


def infer_json_schema(records: DataFrame) -> InferredSchema:
    """Merge the schemas of all valid records in one pass. There is no sampling, so rare fields are included.

    Integers mixed with other numbers widen to ``double``. Other type conflicts and always-null fields fall back
    to ``string``, for which Spark's JSON reader accepts any value.
    """
    return schema_from_aggregates(
        *with_reason(records).agg(*schema_inference_aggregates()).first()
    )


def schema_inference_aggregates() -> list[Column]:
    """Return the aggregates over validated records that :func:`schema_from_aggregates` needs.

    A job that already parses the records can collect them with ``DataFrame.observe``.
    """
    return [
        expr("schema_of_variant_agg(if(reason IS NULL, document, NULL)) AS shape"),
        expr("count_if(reason IS NULL) AS valid"),
        count("reason").alias("skipped"),
    ]


def schema_from_aggregates(shape: str, valid: int, skipped: int) -> InferredSchema:
    """Build the inferred schema from the results of :func:`schema_inference_aggregates`."""
    if not valid:
        return InferredSchema(StructType(), valid, skipped)
    ddl = re.sub(r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", shape)
    return InferredSchema(_to_storable_type(DataType.fromDDL(ddl)), valid, skipped)


def infer_parquet_schema(spark: SparkSession, paths: Collection[str]) -> StructType:
    """Merge the schemas in all Parquet footers on the executors. Return an empty schema if there are no files."""
    try:
        merged_schema = (
            spark.read.option("mergeSchema", True).parquet(*paths).schema
            if paths
            else []
        )
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return StructType()
    except Py4JJavaError as exc:
        if "CANNOT_MERGE_SCHEMAS" not in str(exc):
            raise
        raise TypeConflict(
            "the files store a column in different types; `crawl-mixed` repairs that"
        ) from exc
    return StructType(
        [field for field in merged_schema if field.name not in DATE_PARTS]
    )


def field_types(schema: StructType) -> dict[str, str]:
    """Map each dotted field path to its type name. Structs are listed with their nested fields, arrays without."""
    types_by_path: dict[str, DataType] = {}

    def visit(struct: StructType, prefix: str) -> None:
        for field in struct:
            path = prefix + field.name
            types_by_path[path] = _evolve_type(
                types_by_path.get(path), field.dataType, widen=True
            )
            if isinstance(field.dataType, StructType):
                visit(field.dataType, f"{path}.")

    visit(schema, "")
    return {
        path: data_type.simpleString().partition("<")[0]
        for path, data_type in types_by_path.items()
    }


def schema_from_field_types(types: Mapping[str, str]) -> StructType:
    """Rebuild a schema from :func:`field_types` output. Arrays get string elements, which can hold any JSON value."""
    root = StructType()
    structs = {"": root}
    for path, type_name in sorted(types.items(), key=lambda item: item[0].count(".")):
        parent = max((prefix for prefix in structs if path.startswith(prefix)), key=len)
        if type_name == "struct":
            data_type = structs[f"{path}."] = StructType()
        else:
            data_type = DataType.fromDDL(
                "array<string>" if type_name == "array" else type_name
            )
        structs[parent].add(path.removeprefix(parent), data_type)
    return root


def diff_schemas(old: StructType, found: StructType) -> list[FieldChange]:
    """Return one entry per field path in either schema. A missing field keeps its old type."""
    old_types = field_types(old)
    new_types = field_types(found)

    def classify_change(path: str) -> str:
        if path not in old_types:
            return "added"
        if path not in new_types:
            return "missing"
        return "unchanged" if old_types[path] == new_types[path] else "changed"

    return [
        FieldChange(path, classify_change(path), old_types.get(path), new)
        for path, new in (old_types | new_types).items()
    ]


def evolve_schema(
    old: StructType, found: StructType, widen: bool = False
) -> StructType:
    """Merge ``found`` into ``old``, keeping all existing fields in order and appending new ones.

    Fields take their type from ``found``. With ``widen``, intended for scans of only some of the files, the type is
    widened to hold the old values too. Field names that differ only in case take the casing in ``found``.
    """
    names_by_lowercase = {name.lower(): name for name in found.names}
    old_types = {
        (
            field.name
            if field.name in found.names
            else names_by_lowercase.get(field.name.lower(), field.name)
        ): field.dataType
        for field in old
    }
    new_types = {
        field.name: _evolve_type(old_types.get(field.name), field.dataType, widen)
        for field in found
    }
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (old_types | new_types).items()
        ]
    )


def drop_conflicting_fields(
    data_type: DataType, reserved: Collection[str] = ()
) -> DataType:
    """Drop and log fields whose names collide with another field or a ``reserved`` name.

    Catalogs are case-insensitive. Among names that differ only in case, the one with the fewest capitals is kept.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(drop_conflicting_fields(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    preferred = {
        name.lower(): name
        for name in sorted(
            data_type.names, key=lambda name: -sum(map(str.isupper, name))
        )
    }
    pruned_schema = StructType()
    for field in data_type:
        if (
            field.name.lower() in reserved
            or field.name != preferred[field.name.lower()]
        ):
            log.warning(
                "field %r stays in the files but not in the table: its name is taken",
                field.name,
            )
        else:
            pruned_schema.add(field.name, drop_conflicting_fields(field.dataType))
    return pruned_schema


def _to_storable_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_storable_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storable_type(data_type.elementType))
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return data_type if isinstance(data_type, LongType | BooleanType) else StringType()


def _evolve_type(old: DataType | None, found: DataType, widen: bool) -> DataType:
    if isinstance(old, StructType) and isinstance(found, StructType):
        return evolve_schema(old, found, widen)
    if isinstance(old, ArrayType) and isinstance(found, ArrayType):
        return ArrayType(_evolve_type(old.elementType, found.elementType, widen))
    if old is None or old == found or not widen:
        return found
    return (
        DoubleType()
        if old in _NUMERIC_TYPES and found in _NUMERIC_TYPES
        else StringType()
    )
