"""Reports on the hourly forecasts included in some payloads, which the six-column transform drops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count,
    expr,
    get,
    posexplode,
    sha2,
    transform,
    unhex,
)

from obslake.functions.documents import get_array, get_number, get_string
from obslake.functions.readings import all_not_null, is_plausible
from obslake.functions.times import epoch_hour, parse_utc_minute
from obslake.operators.records import with_parsed_json
from obslake.schema import LOCATION


def hourly_forecasts(objects: DataFrame) -> DataFrame:
    """Return one row per object and forecast ``step``. Unparseable times and missing temperatures are null."""
    return (
        _with_forecast_arrays(objects)
        .select(
            "object_key",
            *LOCATION,
            "temperatures",
            posexplode("times").alias("step", "time"),
        )
        .select(
            "object_key",
            "step",
            *LOCATION,
            parse_utc_minute(col("time")).alias("valid_at"),
            get("temperatures", "step").alias("forecast_c"),
        )
    )


def forecast_errors(objects: DataFrame) -> DataFrame:
    """Compute bias and mean absolute error of Celsius forecasts by lead time, against the feed's own readings.

    A body's current reading is treated as a forecast with lead 0, so readings and forecasts for a location and hour
    share one small window partition and the bodies are parsed only once. Duplicate bodies count once.
    """
    temperature_counts = (
        _distinct_celsius_forecasts(objects)
        .select("*", posexplode("times").alias("step", "time"))
        .withColumns(
            {
                "hour": epoch_hour(parse_utc_minute(col("time"))),
                "temperature_c": get("temperatures", "step"),
            }
        )
        .filter(all_not_null([*LOCATION, "hour"]) & is_plausible("temperature_c"))
        .filter("step = 0 OR hour > issued_hour")
        .groupBy(
            *LOCATION,
            "hour",
            expr("int(hour - issued_hour) AS lead_hours"),
            "temperature_c",
        )
        .agg(count("*").alias("bodies"))
    )
    hour_window = Window.partitionBy(*LOCATION, "hour")
    reading_count = expr("if(lead_hours = 0, bodies, NULL)")
    observed_mean = F.sum(reading_count * col("temperature_c")).over(
        hour_window
    ) / F.sum(reading_count).over(hour_window)
    return (
        temperature_counts.withColumn("error", col("temperature_c") - observed_mean)
        .filter("lead_hours > 0 AND error IS NOT NULL")
        .groupBy("lead_hours")
        .agg(
            F.sum("bodies").alias("pairs"),
            expr("sum(bodies * error) / sum(bodies) AS bias_c"),
            expr("sum(bodies * abs(error)) / sum(bodies) AS mae_c"),
        )
    )


def _distinct_celsius_forecasts(objects: DataFrame) -> DataFrame:
    """Return each Celsius body's times and temperatures with the current reading prepended, deduplicated by body hash."""
    current_temperature = get_number("document", "$.payload.current.temperature_2m")
    return (
        _with_forecast_arrays(objects)
        .filter(
            get_string("document", "$.payload.current_units.temperature_2m") == "°C"
        )
        .withColumn("issued", get_string("document", "$.payload.current.time"))
        .select(
            unhex(sha2("body", 256)).alias("digest"),
            *LOCATION,
            array_prepend(coalesce("times", array()), col("issued")).alias("times"),
            array_prepend(coalesce("temperatures", array()), current_temperature).alias(
                "temperatures"
            ),
            epoch_hour(parse_utc_minute(col("issued"))).alias("issued_hour"),
        )
        .distinct()
    )


def _with_forecast_arrays(objects: DataFrame) -> DataFrame:
    return with_parsed_json(objects).withColumns(
        {
            **{name: get_number("document", f"$.payload.{name}") for name in LOCATION},
            "times": transform(
                get_array("document", "$.payload.hourly.time"),
                lambda time: get_string(time),
            ),
            "temperatures": transform(
                get_array("document", "$.payload.hourly.temperature_2m"),
                lambda value: get_number(value),
            ),
        }
    )
