"""Feed reliability reports by target, hour and endpoint. Redelivered polls are deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, lag, row_number

from obslake.functions.polls import is_http_success, failed
from obslake.functions.readings import all_not_null
from obslake.functions.times import epoch_hour, hour_start
from obslake.operators.bursts import sample_range_bounds
from obslake.operators.responses import decode_responses, deduplicate_polls
from obslake.operators.series import collapse_runs, with_adjacent_rows, with_row_number
from obslake.operators.skew import join_with_hot_key_broadcast
from obslake.schema import LOCATION
from obslake.sources.scratch import materialize

TARGET_KEY = ["target_id"]
POLL_KEY = ["poll_id"]


def target_health(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each target's poll and failure counts, longest failure streak, exact p95 latency and last success time.

    The percentile is computed from a histogram, so a high-volume target needs only one row per distinct latency.
    """
    polls = _polls_with_failure_flag(responses)
    histogram = polls.groupBy("target_id", "elapsed_ms").agg(
        count("*").alias("polls"),
        count("elapsed_ms").alias("timed"),
        count_if("failed").alias("failures"),
        expr("max(polled_at) FILTER (WHERE NOT failed)").alias("last_success_at"),
    )
    target_window = Window.partitionBy("target_id")
    reaches_p95 = (
        F.sum("timed").over(target_window.orderBy("elapsed_ms")) * 100
        >= F.sum("timed").over(target_window) * 95
    )
    totals = (
        histogram.withColumn("reaches_p95", reaches_p95)
        .groupBy("target_id")
        .agg(
            F.sum("polls").alias("polls"),
            F.sum("failures").alias("failures"),
            expr("min(elapsed_ms) FILTER (WHERE reaches_p95)").alias("p95_ms"),
            F.max("last_success_at").alias("last_success_at"),
        )
    )
    range_bounds = sample_range_bounds(responses, TARGET_KEY, "polled_at", POLL_KEY)
    streaks = (
        collapse_runs(
            polls,
            TARGET_KEY,
            "polled_at",
            ["failed"],
            tie_break=POLL_KEY,
            cuts=range_bounds,
        )
        .filter("failed")
        .groupBy("target_id")
        .agg(F.max("length").alias("longest_failure_streak"))
    )
    count_cols = ["polls", "failures", "longest_failure_streak"]
    health_df = (
        targets.select("target_id")
        .join(totals, TARGET_KEY, "left")
        .join(streaks, TARGET_KEY, "left")
    )
    return health_df.fillna(0, count_cols).select(
        "target_id", *count_cols, "p95_ms", "last_success_at"
    )


def missed_polls(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each enabled target's runs of hours without a successful poll, within the responses' time range.

    Runs are derived from the gaps between successful hours, so the full hourly schedule is never generated. Sentinel
    successes one hour before and one hour after the range close the gaps at either end.
    """
    enabled_targets = targets.filter("enabled").select("target_id")
    sentinel_hours = responses.agg(
        array(epoch_hour(F.min("polled_at")) - 1, epoch_hour(F.max("polled_at")) + 1)
    )
    sentinel_rows = enabled_targets.withColumn(
        "span", sentinel_hours.scalar()
    ).selectExpr("target_id", "explode(span) AS hour", "1L AS polls", "0L AS failures")
    target_window = Window.partitionBy("target_id").orderBy("hour")
    return (
        _hourly_poll_counts(responses)
        .join(enabled_targets, TARGET_KEY)
        .unionByName(sentinel_rows)
        .withColumn(
            "wasted", F.sum(expr("if(failures = polls, polls, 0)")).over(target_window)
        )
        .filter("failures < polls")
        .withColumns(
            {
                "last_success": lag("hour").over(target_window),
                "wasted_before": lag("wasted").over(target_window),
            }
        )
        .filter("hour - last_success > 1")
        .select(
            "target_id",
            hour_start(col("last_success") + 1).alias("first_hour"),
            hour_start(col("hour") - 1).alias("last_hour"),
            expr("hour - last_success - 1 AS missed_hours"),
            expr("wasted - wasted_before AS failed_polls"),
        )
    )


def outages(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each endpoint's runs of hours in which more than half of its polls failed, with affected target counts."""
    endpoints = targets.filter("base_url IS NOT NULL").select("target_id", "base_url")
    hourly_counts = materialize(
        _hourly_poll_counts(responses).join(endpoints, TARGET_KEY), "hourly-polls"
    )
    outage_hours = (
        hourly_counts.groupBy("base_url", "hour")
        .agg(
            expr("2 * sum(failures) > sum(polls)").alias("is_bad"),
            count("*").alias("targets"),
        )
        .filter("is_bad")
        .withColumn(
            "outage",
            col("hour")
            - row_number().over(Window.partitionBy("base_url").orderBy("hour")),
        )
    )
    return (
        join_with_hot_key_broadcast(
            hourly_counts, outage_hours, ["base_url", "hour"], weight="targets"
        )
        .filter("is_bad")
        .groupBy("base_url", "outage")
        .agg(
            hour_start(F.min("hour")).alias("started_at"),
            hour_start(F.max("hour") + 1).alias("ended_at"),
            F.sum("polls").alias("polls"),
            F.sum("failures").alias("failures"),
            expr("count(DISTINCT if(failures > 0, target_id, NULL))").alias(
                "targets_hit"
            ),
        )
        .drop("outage")
    )


def grid_point_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the grid point that the feed returned for each target."""
    decoded_df = decode_responses(responses.filter(is_http_success())).select(
        "poll_id", "target_id", "polled_at", *LOCATION
    )
    polls = deduplicate_polls(decoded_df).filter(all_not_null(LOCATION))
    range_bounds = sample_range_bounds(responses, TARGET_KEY, "polled_at", POLL_KEY)
    runs = collapse_runs(
        polls, TARGET_KEY, "polled_at", LOCATION, tie_break=POLL_KEY, cuts=range_bounds
    )
    versions = with_row_number(
        runs, TARGET_KEY, "started_at", "version", tie_break=POLL_KEY, cuts=range_bounds
    )
    return with_adjacent_rows(
        versions, TARGET_KEY, "started_at", tie_break=POLL_KEY, cuts=range_bounds
    ).selectExpr(
        "target_id",
        "int(version) AS version",
        *LOCATION,
        "started_at AS valid_from",
        "next.started_at AS valid_to",
        "length AS polls",
    )


def _polls_with_failure_flag(responses: DataFrame) -> DataFrame:
    return deduplicate_polls(
        responses.select(
            "poll_id", "target_id", "polled_at", "elapsed_ms", failed().alias("failed")
        )
    )


def _hourly_poll_counts(responses: DataFrame) -> DataFrame:
    return (
        _polls_with_failure_flag(responses)
        .groupBy("target_id", epoch_hour("polled_at").alias("hour"))
        .agg(count("*").alias("polls"), count_if("failed").alias("failures"))
    )
