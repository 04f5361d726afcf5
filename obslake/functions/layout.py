"""Helpers for the lake's partition layout: ``<prefix>/year=YYYY/month=MM/day=DD/<time>.json``."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, nullif, regexp_extract

from obslake.schema import DATE_PARTS

DAY_PARTITION_GLOB = "year=[0-9][0-9][0-9][0-9]/month=[0-9][0-9]/day=[0-9][0-9]"
DAY_PARTITION_PATTERN = r"year=(\d{4})/month=(\d\d)/day=(\d\d)/"


def day_folder(day: date) -> str:
    """Return the partition path for ``day``, relative to the zone root."""
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def day_partition_path() -> Column:
    """Build a row's partition path from its partition columns, relative to the zone root."""
    return concat_ws("/", *(concat(lit(f"{part}="), part) for part in DATE_PARTS))


def extract_date_parts(timestamp_str: Column | str) -> dict[str, Column]:
    """Extract zero-padded ``year``, ``month`` and ``day`` from a leading ``YYYY-MM-DD``, or nulls if there is none."""
    return _extract_date_groups(timestamp_str, r"\A(\d{4})-(\d\d)-(\d\d)")


def extract_partition_values(path: Column | str) -> dict[str, Column]:
    """Extract ``year``, ``month`` and ``day`` from the first day partition in a key or path, or nulls if none."""
    return _extract_date_groups(path, DAY_PARTITION_PATTERN)


def is_in_day_partition(key: Column, prefix: str) -> Column:
    """Check whether an object key is in a zero-padded day partition directly under ``prefix``."""
    return key.rlike(rf"\A\Q{prefix}\E/{DAY_PARTITION_PATTERN}")


def filed_under() -> Column:
    """Format a row's partition values as ``YYYY-MM-DD``."""
    return concat_ws("-", *DATE_PARTS)


def object_key(timestamp_str: Column | str, prefix: str = "raw") -> Column:
    """Build a record's object key from its UTC timestamp string, so the partition and file name always match."""
    segments = [
        concat(lit(f"/{name}="), value)
        for name, value in extract_date_parts(timestamp_str).items()
    ]
    return concat(lit(prefix), *segments, lit("/"), timestamp_str, lit(".json"))


def _extract_date_groups(text: Column | str, pattern: str) -> dict[str, Column]:
    return {
        name: nullif(regexp_extract(text, pattern, group), lit(""))
        for group, name in enumerate(DATE_PARTS, start=1)
    }
