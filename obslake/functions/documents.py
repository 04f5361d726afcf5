"""Strict JSON parsing into variants, typed field access, and JSON serialization.

Paths use Spark's variant path syntax, such as ``$.payload.hourly.time[0]``. Field names must match exactly, and a
path that traverses a value of the wrong type returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    lit,
    replace,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType


def decode_utf8(body: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return try_validate_utf8(body.cast("string"))


def decode_json(text: Column) -> Column:
    """Parse ``text`` into a variant, or return null unless it is exactly one RFC 8259 value.

    JSON ``null`` parses to a non-null variant.

    ``try_parse_json`` stops after the first value and ignores trailing content. To detect trailing content, the
    text is parsed as the first element of ``[text, sentinel]``: the sentinel is the second element only if
    nothing else follows the value. The sentinel is a hash of the text, so the input cannot spoof it.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    # Filter a single-element array to reference the parsed value twice without parsing it twice.
    validated = F.filter(
        array(wrapped), lambda pair: try_variant_get(pair, "$[1]", "bigint") == sentinel
    )
    return get_variant(get(validated, 0), "$[0]")


def get_variant(document: Column | str, path: str) -> Column:
    """Return the variant at ``path``. The result is null only if the path is missing."""
    return try_variant_get(document, path, "variant")


def is_object(document: Column | str, path: str = "$") -> Column:
    """Check whether the value at ``path`` is an object, without copying it. Never null."""
    return try_variant_get(document, path, "struct<>").isNotNull()


def get_array(document: Column | str, path: str) -> Column:
    """Return the array at ``path`` as an array of variants, or null if the value is not an array."""
    return try_variant_get(document, path, "array<variant>")


def get_number(document: Column | str, path: str = "$") -> Column:
    """Return the JSON number at ``path`` as a double.

    Quoted numbers and booleans, which Spark would otherwise coerce, return null.
    """
    is_string_or_boolean = schema_of_variant(get_variant(document, path)).isin(
        "STRING", "BOOLEAN"
    )
    return when(~is_string_or_boolean, try_variant_get(document, path, "double"))


def get_typed_value(document: Column | str, path: str, data_type: str) -> Column:
    """Return the ``double``, ``string`` or ``boolean`` at ``path``, or null if the JSON type does not match."""
    if data_type == "double":
        return get_number(document, path)
    if data_type not in ("string", "boolean"):
        raise ValueError(
            f"a JSON scalar is a double, a string or a boolean, not {data_type!r}"
        )
    type_matches = schema_of_variant(get_variant(document, path)) == data_type.upper()
    return when(type_matches, try_variant_get(document, path, data_type))


def get_string(document: Column | str, path: str = "$") -> Column:
    """Return the JSON string at ``path``, or null if the value is not a string."""
    return get_typed_value(document, path, "string")


def json_kind(document: Column) -> Column:
    """Return the JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``.

    A SQL null input returns null.
    """
    spark_type = schema_of_variant(document)
    return (
        when(is_object(document), "object")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(document.isNotNull(), "number")
    )


def one_line(text: Column) -> Column:
    """Convert text to a single JSON Lines record without changing its JSON value or validity.

    Line breaks are replaced with tabs, which JSON also ignores between tokens and forbids inside strings. A leading
    byte order mark is prefixed with a tab, because line readers strip a BOM at the start of a file.
    """
    tab = lit("\t")
    line = replace(replace(text, lit("\n"), tab), lit("\r"), tab)
    return concat(when(text.startswith("\ufeff"), tab).otherwise(""), line)


def to_json_document(schema: StructType) -> Column:
    """Serialize the columns of ``schema``, in order, to a JSON object. Null and non-finite values become ``null``."""
    columns = [
        (
            when(F.abs(field.name) < float("inf"), col(field.name)).alias(field.name)
            if isinstance(field.dataType, DoubleType)
            else field.name
        )
        for field in schema
    ]
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
