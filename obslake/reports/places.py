"""Spatial weather reports: nearest conditions, neighbour deviations, grids, location clusters and wind events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from obslake.functions.geo import has_valid_coordinates
from obslake.functions.readings import STRONG_WIND_KMH, is_strong_wind
from obslake.functions.times import epoch_hour, hour_start
from obslake.operators.latest import get_latest_per_key
from obslake.operators.medians import compute_neighbour_medians
from obslake.operators.observations import (
    aggregate_daily_temperatures,
    filter_with_time_and_location,
)
from obslake.operators.skew import join_with_hot_key_broadcast
from obslake.operators.spatial import (
    SITE_COLUMNS,
    grid_points_within,
    find_nearest_site,
    with_clique,
    with_connected_component,
)
from obslake.schema import LOCATION, METRICS
from obslake.sources.scratch import materialize


def nearest_conditions(
    targets: DataFrame, observations: DataFrame, radius_km: float = 25
) -> DataFrame:
    """For each target, return the latest observation of the nearest location within ``radius_km``, or nulls."""
    latest_df = materialize(
        get_latest_per_key(
            filter_with_time_and_location(observations).filter(has_valid_coordinates())
        ),
        "conditions",
    )
    valid_targets = targets.filter(has_valid_coordinates())
    invalid_targets = targets.filter(~has_valid_coordinates())
    # Targets without valid coordinates bypass the join to avoid skewing them all into one task.
    joined_df = valid_targets.join(
        find_nearest_site(valid_targets, latest_df, radius_km), list(LOCATION), "left"
    )
    return joined_df.unionByName(invalid_targets, allowMissingColumns=True).selectExpr(
        "target_id",
        *(f"{site_col} AS {name}" for site_col, name in zip(SITE_COLUMNS, LOCATION)),
        "distance_km",
        *(f"site_{name} AS {name}" for name in ("ingested_at", *METRICS)),
    )


def neighbour_deviations(
    observations: DataFrame, radius_km: float = 25, min_neighbours: int = 2
) -> DataFrame:
    """Compare each location's daily mean temperature with the median of the other locations within ``radius_km``."""
    means = aggregate_daily_temperatures(
        observations.filter(has_valid_coordinates())
    ).select(*LOCATION, "obs_date", "mean_c")
    medians = compute_neighbour_medians(
        materialize(means, "daily-means"), "mean_c", radius_km, on=["obs_date"]
    )
    return medians.filter(col("neighbours") >= min_neighbours).selectExpr(
        *LOCATION,
        "obs_date",
        "neighbours",
        "mean_c",
        "median AS neighbour_median_c",
        "mean_c - median AS deviation_c",
    )


def temperature_grid(
    observations: DataFrame, radius_km: float = 50, spacing: float = 0.25
) -> DataFrame:
    """Interpolate daily temperatures onto a regular grid by inverse squared distance weighting within ``radius_km``."""
    return (
        grid_points_within(
            aggregate_daily_temperatures(observations.filter(has_valid_coordinates())),
            radius_km,
            spacing,
        )
        .withColumn("weight", expr("1 / power(greatest(distance_km, 1), 2)"))
        .groupBy("grid_lat", "grid_lon", "obs_date")
        .agg(
            count("*").alias("locations"),
            expr("sum(weight * mean_c) / sum(weight) AS temperature_c"),
        )
    )


def location_groups(observations: DataFrame, radius_km: float = 25) -> DataFrame:
    """Group locations linked within ``radius_km`` into connected components, each labeled by its southernmost member."""
    locations = (
        observations.filter(has_valid_coordinates()).select(*LOCATION).distinct()
    )
    points = materialize(with_clique(locations, radius_km), "locations")
    cliques = points.groupBy("clique").agg(
        F.min(struct(*LOCATION)).alias("first"), count("*").alias("members")
    )
    cliques = materialize(
        with_connected_component(cliques, points, radius_km), "cliques"
    )
    groups = cliques.groupBy("group").agg(
        F.min("first").alias("leader"), F.sum("members").alias("group_size")
    )
    clique_groups = join_with_hot_key_broadcast(
        cliques.select("clique", "members", "group"),
        groups,
        ["group"],
        weight="group_size",
    )
    clique_groups = materialize(clique_groups.drop("group"), "groups")
    return join_with_hot_key_broadcast(
        points, clique_groups, ["clique"], weight="members"
    ).selectExpr(
        *LOCATION,
        "leader.latitude AS group_latitude",
        "leader.longitude AS group_longitude",
        "group_size",
    )


def wind_events(
    observations: DataFrame,
    radius_km: float = 50,
    threshold_kmh: float = STRONG_WIND_KMH,
) -> DataFrame:
    """Find storms as connected components of strong-wind readings linked within ``radius_km`` and one hour."""
    hourly_peaks = (
        filter_with_time_and_location(observations)
        .filter(has_valid_coordinates() & is_strong_wind(threshold_kmh))
        .groupBy(*LOCATION, epoch_hour("ingested_at").alias("hour"))
        .agg(F.max("wind_speed_kmh").alias("peak_kmh"))
    )
    points = materialize(
        with_clique(hourly_peaks, radius_km, step="hour"), "strong-wind"
    )
    cliques = points.groupBy("clique").agg(count("*").alias("members"))
    cliques = materialize(
        with_connected_component(cliques, points, radius_km, step="hour"), "cliques"
    )
    return (
        join_with_hot_key_broadcast(points, cliques, ["clique"], weight="members")
        .groupBy("group", *LOCATION)
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            count("*").alias("points"),
            F.max("peak_kmh").alias("peak_kmh"),
        )
        .groupBy("group")
        .agg(
            F.min(
                struct(hour_start(col("first_hour")).alias("first_hour"), *LOCATION)
            ).alias("origin"),
            hour_start(F.max("last_hour")).alias("last_hour"),
            F.sum("points").alias("points"),
            count("*").alias("locations"),
            F.max("peak_kmh").alias("peak_kmh"),
        )
        .select("origin.*", "last_hour", "points", "locations", "peak_kmh")
    )
