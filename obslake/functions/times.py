"""UTC date and time arithmetic, and ISO-8601 parsing and formatting.

All calculations are based on the Unix epoch. ``date_trunc``, ``to_date`` and ``date_format`` use the session time
zone instead, and would assign records to the wrong day partition in a non-UTC session.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    concat,
    date_from_unix_date,
    expr,
    floor,
    left,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# The lake is refreshed at this minute of every hour, after the top-of-the-hour polls have landed.
REFRESH_MINUTE = 15

# Accepted timestamp format: full date and time, up to six fractional digits, and an explicit offset.
_ISO_INSTANT = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
_ISO_MINUTE = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def epoch_bucket(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the ``bucket_seconds`` interval containing ``time``, counted from the epoch."""
    return floor(unix_seconds(time) / bucket_seconds)


def epoch_hour(time: Column | str) -> Column:
    """Return the number of whole hours since the epoch. Consecutive UTC hours differ by one."""
    return epoch_bucket(time, HOUR)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an :func:`epoch_hour`."""
    return timestamp_seconds(hour * HOUR)


def next_run_time(time: Column | str, minute: int) -> Column:
    """Return the first timestamp strictly after ``time`` that is ``minute`` minutes past a UTC hour."""
    next_hour = floor((unix_seconds(time) - minute * MINUTE) / HOUR) + 1
    return timestamp_seconds(next_hour * HOUR + minute * MINUTE)


def count_distinct_hours_of_day(time: Column | str) -> Column:
    """Count distinct UTC hours of the day. This aggregate uses a bitmask to avoid the shuffle of a distinct count."""
    hour_bit = call_function(
        "shiftleft", lit(1), pmod(epoch_hour(time), 24).cast("int")
    )
    return bit_count(bit_or(hour_bit))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_bucket(time, DAY).cast("int"))


def day_fraction(time: Column | str) -> Column:
    """Return the elapsed fraction of the UTC day, in [0, 1)."""
    return pmod(unix_micros(time), DAY * MICROS_PER_SECOND) / (DAY * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, rounded down to whole seconds."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


def iso_utc(time: Column | str) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``, omitting a zero fraction. The strings sort chronologically."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(time), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    micros = pmod(unix_micros(time), MICROS_PER_SECOND)
    fraction = when(micros > 0, lpad(micros.cast("string"), 7, ".00000")).otherwise("")
    return concat(
        overlay(utc_ntz.cast("string"), lit("T"), 11), fraction, lit("+00:00")
    )


def parse_instant(text: Column) -> Column:
    """Parse a full ISO-8601 timestamp with ``Z`` or an offset. Return null for any other input.

    A plain Spark cast would accept date-only and padded strings, and would reject offsets beyond 18 hours.
    """
    normalized = replace(text, lit("Z"), lit("+00:00"))
    local_time = _parse_as_utc(left(normalized, length(normalized) - 6))
    abs_offset_minutes = substring(normalized, -5, 2).cast("long") * 60 + substring(
        normalized, -2, 2
    ).cast("long")
    offset_minutes = when(
        substring(normalized, -6, 1) == "-", -abs_offset_minutes
    ).otherwise(abs_offset_minutes)
    instant = timestamp_micros(
        unix_micros(local_time) - offset_minutes * (MINUTE * MICROS_PER_SECOND)
    )
    return when(text.rlike(_ISO_INSTANT), instant)


def parse_utc_minute(text: Column) -> Column:
    """Parse a payload's ``YYYY-MM-DDTHH:MM`` string as a UTC timestamp. Return null for any other input."""
    return when(text.rlike(_ISO_MINUTE), _parse_as_utc(concat(text, lit(":00"))))


def _parse_as_utc(datetime_str: Column) -> Column:
    return concat(datetime_str, lit("Z")).try_cast("timestamp")
