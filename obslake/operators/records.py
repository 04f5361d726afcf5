"""Landed records: parsing, validating, repairing and flattening them into observations.

Functions here take either typed raw records, with a ``payload`` struct, or schemaless ones, whose JSON text
is in ``body``. None of them shuffles, and none fails on a bad body.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    lit,
    raise_error,
    regexp_replace,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NullType, StringType, StructType

from obslake.functions.documents import (
    decode_json,
    is_object,
    get_variant,
    get_number,
    get_string,
    get_typed_value,
)
from obslake.functions.layout import extract_partition_values, is_in_day_partition
from obslake.functions.times import parse_instant
from obslake.schema import DATE_PARTS, WEATHER_MAPPING, Field, FieldMapping

# For each unit a payload may declare: its zero point and its size, relative to °C and km/h.
TEMPERATURE_UNITS = {"°C": (0.0, 1.0), "°F": (32.0, 1 / 1.8)}
WIND_UNITS = {"km/h": (0.0, 1.0), "m/s": (0.0, 3.6), "mph": (0.0, 1.609344)}


def with_parsed_json(
    records: DataFrame, text: Column | None = None, name: str = "document"
) -> DataFrame:
    """Add the strictly parsed ``text``, by default ``body``, as a variant column.

    The variant comes out of a one-element ``explode`` so that each record is parsed once. As a plain column,
    its expression would be copied into every later filter that mentions it.
    """
    document = decode_json(col("body") if text is None else text)
    return records.select("*", explode(array(document)).alias(name))


def filter_partitioned_objects(objects: DataFrame, prefix: str = "raw") -> DataFrame:
    """The objects that lie in a day folder of the zone ``prefix``, with that folder's date parts."""
    return objects.filter(is_in_day_partition(col("object_key"), prefix)).withColumns(
        extract_partition_values("object_key")
    )


def flatten(
    raw: DataFrame, mapping: FieldMapping = WEATHER_MAPPING, keep: Sequence[str] = ()
) -> DataFrame:
    """Typed raw records as observations, followed by the columns in ``keep``. Values are only renamed.

    A field that the schema lacks is null. Text where the mapping expects another type fails the job, because ``55``
    and ``"55"`` can no longer be told apart: read JSON with the mapping's own schema rather than a crawled one.
    """
    payload_type = raw.schema["payload"].dataType
    return raw.select(
        "ingested_at", *(_struct_field(field, payload_type) for field in mapping), *keep
    )


def flatten_lenient(
    records: DataFrame,
    mapping: FieldMapping = WEATHER_MAPPING,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Schemaless records as observations, after the columns in ``keep``. What is missing or mistyped is null."""
    return with_parsed_json(records).select(*keep, *_observation_columns(mapping))


def flatten_by_source(
    records: DataFrame,
    feeds: Mapping[str, FieldMapping],
    default: FieldMapping = WEATHER_MAPPING,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flatten each record that has an object payload by the mapping of its ``source``, in a single pass.

    Sources without a mapping use ``default``. A column that a source does not map is null for its records.
    """
    columns = {field.name: _extract_payload_field(field) for field in default}
    for source, mapping in feeds.items():
        own = {field.name: _extract_payload_field(field) for field in mapping}
        is_source = col("source") == source
        columns = {
            name: when(is_source, own.get(name)).otherwise(columns.get(name))
            for name in columns | own
        }
    return (
        with_parsed_json(records)
        .filter(is_object("document", "$.payload"))
        .withColumns(
            {
                name: get_string("document", f"$.{name}")
                for name in ("source", "ingested_at")
            }
        )
        .select(
            *keep,
            "source",
            "ingested_at",
            *(value.alias(name) for name, value in columns.items()),
        )
    )


def with_reason(records: DataFrame) -> DataFrame:
    """Add ``document``, and ``reason``: why the record cannot be transformed, or null if it can."""
    has_payload = get_variant("document", "$.payload").isNotNull()
    reason = (
        when(~is_object("document"), "malformed_json")
        .when(
            ~is_object("document", "$.payload"),
            when(has_payload, "bad_payload").otherwise("missing_payload"),
        )
        .when(get_string("document", "$.ingested_at").isNull(), "missing_ingested_at")
        .when(_is_present_non_object("document", "$.payload.current"), "bad_current")
    )
    return with_parsed_json(records).withColumn("reason", reason)


def split_invalid(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows that have a ``reason`` column into the valid ones, without it, and the rejects."""
    return judged.filter("reason IS NULL").drop("reason"), judged.filter(
        "reason IS NOT NULL"
    )


def validate_and_flatten(
    records: DataFrame, mapping: FieldMapping = WEATHER_MAPPING
) -> DataFrame:
    """The records' own columns, their ``reason`` and their observation, from one parse."""
    return with_reason(records).select(
        *records.columns, "reason", *_observation_columns(mapping)
    )


def keep_body_for_rejects(judged: DataFrame) -> DataFrame:
    """Keep ``body`` only for rejects, which makes flattened records small enough to cache."""
    return judged.withColumn("body", when(col("reason").isNotNull(), col("body")))


def flatten_validated_records(
    judged: DataFrame, mapping: FieldMapping = WEATHER_MAPPING
) -> DataFrame:
    """The result of :func:`with_reason`, flattened. Only rejects keep their ``body``."""
    return keep_body_for_rejects(
        judged.select(*judged.drop("document").columns, *_observation_columns(mapping))
    )


def split_outputs(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a raw zone's :func:`observations_or_rejects` into the rows of the processed zone and of the quarantine."""
    valid, rejects = split_invalid(rows)
    return valid.drop("source_file", "body"), rejects.select(
        "source_file", "reason", "body", *DATE_PARTS
    )


def repair_records(
    objects: DataFrame, mapping: FieldMapping = WEATHER_MAPPING
) -> DataFrame:
    """Flatten the objects that mechanical repairs make valid, and name the ``repairs``.

    ``time`` takes a missing ``ingested_at`` from the file name, ``payload`` decodes a payload that was encoded
    twice, and ``current`` drops a ``current`` that is not an object.
    """
    parsed = with_parsed_json(
        with_parsed_json(objects), get_string("document", "$.payload"), "decoded"
    )
    encoded_twice = is_object("decoded")
    payload = when(encoded_twice, col("decoded")).otherwise(
        get_variant("document", "$.payload")
    )
    stamp = get_string("document", "$.ingested_at")
    file_stamp = regexp_replace(substring_index("object_key", "/", -1), r"\.json\z", "")
    repairs = concat_ws(
        ",",
        when(stamp.isNull(), "time"),
        when(encoded_twice, "payload"),
        when(_is_present_non_object("payload", "$.current"), "current"),
    )
    return (
        parsed.withColumn("payload", payload)
        .filter(is_object("payload"))
        .select(
            "object_key",
            repairs.alias("repairs"),
            coalesce(stamp, file_stamp).alias("ingested_at"),
            *(
                get_typed_value("payload", f"$.{field.path}", field.type).alias(
                    field.name
                )
                for field in mapping
            ),
        )
        .filter("repairs != ''")
    )


def normalize_units(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Temperature in °C and wind in km/h, whatever units the payload declares. Unknown units give null."""
    units = {
        "temperature_unit": coalesce(
            get_string("document", "$.payload.current_units.temperature_2m"), lit("°C")
        ),
        "wind_unit": coalesce(
            get_string("document", "$.payload.current_units.wind_speed_10m"),
            lit("km/h"),
        ),
    }
    temperature = _convert_unit(
        "$.payload.current.temperature_2m", "temperature_unit", TEMPERATURE_UNITS
    )
    wind = _convert_unit("$.payload.current.wind_speed_10m", "wind_unit", WIND_UNITS)
    return (
        with_parsed_json(records)
        .filter(is_object("document", "$.payload.current"))
        .withColumns(units)
        .select(
            *keep,
            *units,
            temperature.alias("temperature_c"),
            wind.alias("wind_speed_kmh"),
        )
    )


def to_warehouse_schema(processed: DataFrame) -> DataFrame:
    """Turn the text in ``ingested_at`` into an instant, or null if it is not readable."""
    return processed.withColumn("ingested_at", parse_instant(col("ingested_at")))


def _struct_field(field: Field, data_type: DataType) -> Column:
    value = col("payload")
    for step in field.steps:
        if isinstance(data_type, ArrayType) and isinstance(step, int):
            value = get(value, step)
            data_type = data_type.elementType
        elif isinstance(data_type, StructType) and step in data_type.names:
            value = value.getField(step)
            data_type = data_type[step].dataType
        else:
            value, data_type = lit(None), NullType()
    if isinstance(data_type, StringType) and field.type != "string":
        value = when(
            value.isNotNull(),
            raise_error(f"payload.{field.path} was read as text, not {field.type}"),
        )
    return value.try_cast(field.type).alias(field.name)


def _extract_payload_field(field: Field) -> Column:
    return get_typed_value("document", f"$.payload.{field.path}", field.type)


def _observation_columns(mapping: FieldMapping) -> list[Column]:
    time = get_string("document", "$.ingested_at").alias("ingested_at")
    return [
        time,
        *(_extract_payload_field(field).alias(field.name) for field in mapping),
    ]


def _is_present_non_object(document: str, path: str) -> Column:
    return ~is_object(document, path) & get_variant(document, path).isNotNull()


def _convert_unit(
    path: str, unit: str, scales: Mapping[str, tuple[float, float]]
) -> Column:
    value = get_number("document", path)
    return coalesce(
        *(
            when(col(unit) == name, (value - zero) * size)
            for name, (zero, size) in scales.items()
        )
    )
