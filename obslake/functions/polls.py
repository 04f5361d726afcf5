"""Expressions for building feed requests and detecting failed polls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_join, concat, expr, lit

REQUEST_TIMEOUT_SECONDS = 10


def clean_variables(variables: Column | str) -> Column:
    """Remove null, empty and duplicate entries from the array, preserving order."""
    return array_distinct(F.filter(variables, lambda name: name != ""))


def build_request_url(
    base_url: Column, latitude: Column, longitude: Column, variables: Column
) -> Column:
    """Build the request URL for the current ``variables`` at a location, with coordinates rounded to four decimals."""
    return concat(
        base_url,
        lit("?latitude="),
        _format_coordinate(latitude),
        lit("&longitude="),
        _format_coordinate(longitude),
        lit("&current="),
        array_join(variables, ","),
    )


def is_http_success() -> Column:
    """Check whether ``status`` is an HTTP 2xx code. Never null."""
    return expr("(status BETWEEN 200 AND 299) IS TRUE")


def is_timed_out() -> Column:
    """Check whether ``elapsed_ms`` exceeds the request timeout. False if ``elapsed_ms`` is null."""
    return expr(f"(elapsed_ms > {REQUEST_TIMEOUT_SECONDS * 1000}) IS TRUE")


def failed() -> Column:
    """Check whether the poll timed out or has no 2xx status, regardless of the response body. Never null."""
    return is_timed_out() | ~is_http_success()


def _format_coordinate(degrees: Column) -> Column:
    # Cast to decimal to avoid scientific notation: a double would format 0.0001 as 1.0E-4.
    return degrees.try_cast("decimal(7,4)").cast("string")
