"""Approximate aggregations using sketches, which scan the data once and shuffle only bounded-size summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    xxhash64,
)

from obslake.functions.readings import all_not_null, null_if_implausible
from obslake.functions.times import utc_date
from obslake.operators.observations import filter_with_time_and_location
from obslake.schema import LOCATION, METRICS

PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
_HLL_BITS = 14
# Per-task frequent-items sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def metric_quantiles(
    observations: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate daily percentiles of each metric's plausible values, with relative rank error up to ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            count(null_if_implausible(metric)).alias("readings"),
            percentile_approx(
                null_if_implausible(metric), probabilities, round(1 / rank_error)
            ).alias("estimates"),
        ).alias(metric)
        for metric in METRICS
    ]
    estimates = explode(map_from_arrays(lit(list(percentiles)), "summary.estimates"))
    return (
        observations.filter("ingested_at IS NOT NULL")
        .groupBy(utc_date("ingested_at").alias("obs_date"))
        .agg(*summaries)
        .unpivot("obs_date", list(METRICS), "metric", "summary")
        .select(
            "obs_date",
            "metric",
            "summary.readings",
            estimates.alias("percentile", "estimate"),
        )
        .select("obs_date", "metric", "percentile", "readings", "estimate")
    )


def daily_location_sketches(observations: DataFrame) -> DataFrame:
    """Return each day's exact row count and a HyperLogLog ``sketch`` of its locations."""
    return (
        filter_with_time_and_location(observations)
        .groupBy(utc_date("ingested_at").alias("obs_date"))
        .agg(
            count("*").alias("observations"),
            hll_sketch_agg(xxhash64(*LOCATION), _HLL_BITS).alias("sketch"),
        )
    )


def estimate_distinct_locations(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct locations per day, month and ``all`` by merging the :func:`daily_location_sketches` output."""
    period = expr("explode(array(string(obs_date), left(string(obs_date), 7), 'all'))")
    return (
        daily_sketches.withColumn("period", period)
        .groupBy("period")
        .agg(
            F.sum("observations").alias("observations"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("locations_estimate"),
        )
    )


def busiest_locations(observations: DataFrame, support: float = 0.02) -> DataFrame:
    """Find heavy hitters: every location whose fraction of the rows exceeds ``support``, and none below half of it.

    A frequent-items sketch with ``k`` counters has an error below ``3 / k`` of the rows, here a tenth of ``support``.
    """
    num_counters = round(30 / support)
    threshold = 0.75 * support
    # Sketches do not support structs. Doubles round-trip through strings, and adding zero normalizes -0.0 to 0.0.
    location_expr = "concat_ws(' ', latitude + 0D, longitude + 0D)"
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {int(2 / threshold)})"
    return (
        observations.filter(all_not_null(LOCATION))
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate({location_expr}, {num_counters}) AS sketch"),
            count("*").alias("rows"),
        )
        # Group by a constant so that empty input returns no rows; a global merge would fail on it.
        .groupBy(lit("all"))
        .agg(expr(f"{top_k_expr} AS top"), F.sum("rows").alias("total_rows"))
        .selectExpr("inline(top) AS (place, rows_estimate)", "total_rows")
        .filter(col("rows_estimate") >= col("total_rows") * threshold)
        .selectExpr(
            "double(split_part(place, ' ', 1)) AS latitude",
            "double(split_part(place, ' ', 2)) AS longitude",
            "rows_estimate",
            "total_rows",
        )
    )
