"""The observation data model: a field mapping and the schemas derived from it for each pipeline stage."""

import json
import re
from collections.abc import Sequence
from importlib import resources
from pathlib import Path
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

LOCATION = ("latitude", "longitude")
METRICS = ("temperature_c", "wind_speed_kmh", "humidity_pct")
OBSERVATION_COLUMNS = ("ingested_at", *LOCATION, *METRICS)
DATE_PARTS = ("year", "month", "day")

DEFAULT_SOURCE = "feed-main"

_FIELD_TYPES = {
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
}


class Field(NamedTuple):
    """An output column and its path within ``payload``, such as ``air.temp_c`` or ``position[1]``."""

    name: str
    path: str
    type: str = "double"

    @property
    def steps(self) -> tuple[str | int, ...]:
        """The path split into field names and array indexes."""
        return tuple(
            name or int(index)
            for name, index in re.findall(r"([^.\[\]]+)|\[(\d+)]", self.path)
        )


FieldMapping = Sequence[Field]

# Payload paths of the five numeric observation fields in the main feed.
WEATHER_MAPPING: FieldMapping = (
    Field("latitude", "latitude"),
    Field("longitude", "longitude"),
    Field("temperature_c", "current.temperature_2m"),
    Field("wind_speed_kmh", "current.wind_speed_10m"),
    Field("humidity_pct", "current.relative_humidity_2m"),
)


def load_feeds(path: str | None = None) -> dict[str, FieldMapping]:
    """Load the field mapping for each source from a JSON file, by default the bundled ``feeds.json``."""
    file = Path(path) if path else resources.files(__package__) / "feeds.json"
    feeds = json.loads(file.read_text(encoding="utf-8"))
    return {
        source: tuple(Field(**field) for field in fields)
        for source, fields in feeds.items()
    }


def raw_schema(mapping: FieldMapping = WEATHER_MAPPING) -> StructType:
    """Build the envelope schema with only the mapped payload fields, so the JSON reader skips the rest."""
    payload = _build_nested_type(
        [(field.steps, _FIELD_TYPES[field.type]) for field in mapping]
    )
    return (
        StructType()
        .add("ingested_at", "string")
        .add("source", "string")
        .add("payload", payload)
    )


def flat_schema(time_type: str, mapping: FieldMapping = WEATHER_MAPPING) -> StructType:
    """Build a flat schema of ``ingested_at`` followed by the mapped columns."""
    schema = StructType().add("ingested_at", time_type)
    for field in mapping:
        schema.add(field.name, _FIELD_TYPES[field.type])
    return schema


def with_date_partition_fields(schema: StructType) -> StructType:
    """Add the partition columns as strings. Type inference would make them integers and drop their zero padding."""
    return StructType(
        [*schema, *(StructField(part, StringType()) for part in DATE_PARTS)]
    )


def _build_nested_type(
    leaves: list[tuple[tuple[str | int, ...], DataType]],
) -> DataType:
    first_path, first_type = leaves[0]
    if not first_path:
        return first_type
    if isinstance(first_path[0], int):
        return ArrayType(
            _build_nested_type([(path[1:], leaf_type) for path, leaf_type in leaves])
        )
    fields = {}
    for path, leaf_type in leaves:
        fields.setdefault(path[0], []).append((path[1:], leaf_type))
    return StructType(
        [
            StructField(name, _build_nested_type(children))
            for name, children in fields.items()
        ]
    )


RAW_SCHEMA = raw_schema()
PROCESSED_SCHEMA = flat_schema("string")
WAREHOUSE_SCHEMA = flat_schema("timestamp")
