"""Reports that replay the dashboard's request log against the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from obslake.functions.readings import STALE_AFTER_SECONDS
from obslake.functions.times import seconds_between, utc_date
from obslake.operators.bursts import sample_range_bounds
from obslake.operators.series import as_of_join
from obslake.schema import LOCATION, OBSERVATION_COLUMNS

REQUEST_KEY = ["request_id"]


def conditions_as_of(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """As-of join each logged request to the observation the dashboard should have shown, and add its age."""
    unique_requests = requests.dropDuplicates(REQUEST_KEY)
    history = observations.select(*OBSERVATION_COLUMNS)
    range_bounds = sample_range_bounds(
        requests, LOCATION, "requested_at", REQUEST_KEY
    ) | sample_range_bounds(history, LOCATION, "ingested_at")
    joined_df = as_of_join(
        unique_requests,
        history,
        LOCATION,
        "requested_at",
        "ingested_at",
        tie_break=REQUEST_KEY,
        cuts=range_bounds,
    )
    age = seconds_between("found.ingested_at", "requested_at")
    return joined_df.select(
        "request_id", "requested_at", "found.*", age.alias("age_seconds")
    )


def daily_service_levels(
    requests: DataFrame,
    observations: DataFrame,
    stale_after_seconds: int = STALE_AFTER_SECONDS,
) -> DataFrame:
    """Count the requests per UTC day that matched a fresh observation, a stale one, or none."""
    age = col("age_seconds")
    return (
        conditions_as_of(requests, observations)
        .groupBy(utc_date("requested_at").alias("request_date"))
        .agg(
            count("*").alias("requests"),
            count_if(age <= stale_after_seconds).alias("fresh"),
            count_if(age > stale_after_seconds).alias("stale"),
            count_if(age.isNull()).alias("no_data"),
            F.max(age).alias("max_age_seconds"),
        )
    )
