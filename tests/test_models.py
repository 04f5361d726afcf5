"""Test the models for row coverage, accuracy on held-out days and absence of data leakage."""

import math
import random
from datetime import UTC, date, datetime

import numpy as np
from pyspark.sql.functions import col, count, count_distinct, when

from obslake.models import climate, humidity, temperature
from obslake.queries import learning, load_sql
from obslake.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    collect_sorted_rows,
    run_sql,
    table,
)

CUTOFF = datetime(2026, 1, 1, tzinfo=UTC)


def perturb_metric_since(observations_df, start_time, metric):
    """Halve ``metric`` from ``start_time`` onward. Only values from 0 to 60 change, so they remain plausible."""
    should_perturb = (col("ingested_at") >= start_time) & col(metric).between(0, 60)
    return observations_df.withColumn(
        metric, when(should_perturb, col(metric) / 2).otherwise(col(metric))
    )


def test_daily_cycle_fits_noiseless_sinusoid_exactly(spark):
    minutes = random.Random(1).sample(range(5_000), 200)
    angles = [2 * math.pi * minute / 1_440 for minute in minutes]
    rows = [
        (
            at(minutes=minute),
            1.0,
            2.0,
            12 + 3 * math.cos(angle) - 4 * math.sin(angle),
            None,
            None,
        )
        for minute, angle in zip(minutes, angles)
    ]
    fit_df = temperature.fit_daily_cycle(table(spark, "weather_observations", rows))
    assert_rows_equal(fit_df, [(1.0, 2.0, 200, 12.0, 3.0, -4.0, 0.0)], tolerance=1e-6)


def test_forecast_covers_every_hour_following_an_observed_hour(spark, tables):
    sql = load_sql("partial/hours_to_forecast")
    forecast_df = learning.forecast_next_hour_temperature(spark, tables)
    assert_matches_sql(
        forecast_df.where("abs(predicted_c) < 1e3").drop("predicted_c"), sql, tables
    )


def test_forecast_beats_persistence_baseline_without_leakage(spark, realistic_tables):
    observations_df = read_table(spark, realistic_tables, "weather_observations")
    forecast_df = temperature.forecast_next_hour(observations_df, CUTOFF.date())
    [(mae_ratio,)] = collect_sorted_rows(
        forecast_df.selectExpr(
            "avg(abs(predicted_c - actual_c)) / avg(abs(previous_c - actual_c))"
        )
    )
    assert mae_ratio < 0.7

    perturb_start = datetime(2026, 1, 2, 6, tzinfo=UTC)
    perturbed_df = temperature.forecast_next_hour(
        perturb_metric_since(observations_df, perturb_start, "temperature_c"),
        CUTOFF.date(),
    )
    expected_df, actual_df = (
        df.where(col("hour_start") <= perturb_start).drop("actual_c")
        for df in (forecast_df, perturbed_df)
    )
    assert_rows_equal(actual_df, collect_sorted_rows(expected_df), tolerance=1e-6)


def test_frost_prediction_covers_every_day_following_an_observed_day(spark, tables):
    predictions_df = learning.predict_next_day_frost(spark, tables).where(
        "frost_probability BETWEEN 0 AND 1"
    )
    labeled_rows = collect_sorted_rows(run_sql(load_sql("partial/frost_cases"), tables))
    assert_rows_equal(
        predictions_df.drop("frost_probability"),
        [row for row in labeled_rows if row[2] >= CUTOFF.date()],
    )


def test_frost_prediction_beats_base_rate_without_leakage(spark, realistic_tables):
    observations_df = read_table(spark, realistic_tables, "weather_observations")
    labeled_rows = collect_sorted_rows(
        run_sql(load_sql("partial/frost_cases"), realistic_tables)
    )
    base_rate = np.mean(
        [had_frost for *_, day, had_frost in labeled_rows if day < CUTOFF.date()]
    )
    predictions_df = temperature.predict_frost(observations_df, CUTOFF.date())
    labels, probabilities = np.array(
        collect_sorted_rows(predictions_df.select("had_frost", "frost_probability"))
    ).T
    assert np.mean((probabilities - labels) ** 2) < 0.4 * np.mean(
        (base_rate - labels) ** 2
    )

    perturbed_temperature = when(
        col("ingested_at") >= CUTOFF, col("temperature_c") - 9
    ).otherwise(col("temperature_c"))
    perturbed_df = temperature.predict_frost(
        observations_df.withColumn("temperature_c", perturbed_temperature),
        CUTOFF.date(),
    )
    expected_df, actual_df = (
        df.where(col("obs_date") == date(2026, 1, 1)).drop("had_frost")
        for df in (predictions_df, perturbed_df)
    )
    assert_rows_equal(actual_df, collect_sorted_rows(expected_df), tolerance=1e-6)


def test_humidity_imputation_covers_every_eligible_row(spark, tables):
    sql = load_sql("partial/rows_to_impute")
    is_valid = "estimate_pct BETWEEN 0 AND 100 AND filled_pct = if(is_imputed, estimate_pct, humidity_pct)"
    imputed_df = learning.impute_missing_humidity(spark, tables).where(is_valid)
    assert_matches_sql(imputed_df.drop("estimate_pct", "filled_pct"), sql, tables)


def test_humidity_imputation_beats_mean_baseline_without_leakage(
    spark, realistic_tables
):
    observations_df = read_table(spark, realistic_tables, "weather_observations")
    imputed_df = humidity.impute_humidity(observations_df, CUTOFF.date())
    observed_pdf = imputed_df.where("NOT is_imputed").toArrow().to_pandas()
    train_pdf = observed_pdf[observed_pdf.ingested_at < CUTOFF]
    test_pdf = observed_pdf[observed_pdf.ingested_at >= CUTOFF]
    baseline_mae = (test_pdf.humidity_pct - train_pdf.humidity_pct.mean()).abs().mean()
    assert (
        test_pdf.humidity_pct - test_pdf.estimate_pct
    ).abs().mean() < 0.7 * baseline_mae

    perturbed_df = humidity.impute_humidity(
        perturb_metric_since(observations_df, CUTOFF, "humidity_pct"), CUTOFF.date()
    )
    expected_df, actual_df = (
        df.drop("humidity_pct", "filled_pct") for df in (imputed_df, perturbed_df)
    )
    assert_rows_equal(actual_df, collect_sorted_rows(expected_df), tolerance=1e-6)


def test_clustering_covers_every_location_with_enough_observations(spark, tables):
    sql = load_sql("partial/location_climates")
    clustered_df = learning.cluster_location_climates(spark, tables).where(
        "cluster_id BETWEEN 0 AND 4"
    )
    assert_matches_sql(clustered_df.drop("cluster_id"), sql, tables)


def test_climate_clusters_have_low_within_cluster_variance(spark, realistic_tables):
    result = np.array(
        collect_sorted_rows(learning.cluster_location_climates(spark, realistic_tables))
    )
    features, labels = result[:, 2:5], result[:, 5].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.95
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_cluster_count_is_capped_by_distinct_climates(spark):
    location_readings = [
        (float(index), 0.0, 10.0 * (index % 2), 0.1, 50.0) for index in range(6)
    ]
    rows = [
        (at(hours=hour), *reading)
        for reading in location_readings
        for hour in range(24)
    ]
    clustered_df = climate.cluster_climates(table(spark, "weather_observations", rows))
    cluster_stats = collect_sorted_rows(
        clustered_df.groupBy("cluster_id").agg(
            count_distinct("mean_temperature_c"), count("*")
        )
    )
    assert cluster_stats == [(0, 1, 3), (1, 1, 3)]


def compute_leave_one_out_scores(readings):
    """Return each reading's Mahalanobis distance from the other readings in its season, weighted by location.

    Each reading is a (season, timestamp, latitude, longitude, *metrics) tuple.
    """
    seasons, locations = np.array([row[0] for row in readings]), np.array(
        [row[2:4] for row in readings]
    )
    metrics = np.array([row[4:] for row in readings])
    scores = np.zeros(len(readings))
    locations = np.nan_to_num(locations, nan=1e9)
    for season, *location in {
        (season, *location) for season, location in zip(seasons, locations)
    }:
        weights = (seasons == season) / np.sum(seasons == season)
        for coordinate_matches in (
            np.rint(locations / 10) == np.rint(np.divide(location, 10)),
            locations == location,
        ):
            group_mask = (seasons == season) & coordinate_matches.all(axis=1)
            weights = (group_mask + 8 * weights) / (group_mask.sum() + 8)
        remaining_weight = max(1 - weights[group_mask][0], 1e-9)
        first_moment = weights @ metrics
        second_moment = (metrics.T * weights) @ metrics + np.eye(3)
        for index in np.flatnonzero(group_mask):
            held_out = metrics[index]
            mean = (first_moment - (1 - remaining_weight) * held_out) / remaining_weight
            covariance = (
                second_moment - (1 - remaining_weight) * np.outer(held_out, held_out)
            ) / remaining_weight - np.outer(mean, mean)
            scores[index] = math.sqrt(
                (held_out - mean) @ np.linalg.solve(covariance, held_out - mean)
            )
    return scores.tolist()


def test_all_anomalies_are_returned_and_ranked_by_score(spark, tables):
    readings = collect_sorted_rows(
        run_sql(load_sql("partial/seasonal_readings"), tables)
    )
    expected = [
        (*row[1:], score)
        for row, score in zip(readings, compute_leave_one_out_scores(readings))
        if score > 4
    ]
    anomalies = learning.score_unusual_observations(spark, tables).toArrow()
    assert_rows_equal(
        anomalies.drop_columns(["review_rank", "season", "main_cause"]),
        expected,
        tolerance=1e-6,
    )
    ranking = collect_sorted_rows(anomalies.select(["review_rank", "score"]))
    assert ranking == list(
        enumerate(sorted(anomalies["score"].to_pylist(), reverse=True), start=1)
    )


def test_multivariate_outliers_rank_first(spark):
    rng = np.random.default_rng(2)
    temperature_z = rng.normal(size=600)
    inliers = np.column_stack(
        [
            10 + 5 * temperature_z,
            rng.normal(30, 5, 600),
            55 - 10 * temperature_z + rng.normal(0, 1.5, 600),
        ]
    )
    winter_metrics = np.vstack([inliers, [17.0, 30.0, 70.0]])
    rows = [
        (at(hours=hour), 1.0, 2.0, *metrics)
        for hour, metrics in enumerate(winter_metrics.tolist())
    ]
    # The same reading is normal for this location in summer, and is still scored at a location with no other readings.
    rows += [
        (at(days=180, hours=hour), 1.0, 2.0, 17.0, 30.0, 70.0) for hour in range(60)
    ]
    rows += [(at(), 5.0, 5.0, 17.0, 30.0, 70.0)]
    observations_df = table(spark, "weather_observations", rows)

    expected_scores = compute_leave_one_out_scores(
        [(row[0].month == 7, *row) for row in rows]
    )
    scores_df = climate.score_observations(observations_df).select(
        "ingested_at", "latitude", "score"
    )
    assert_rows_equal(
        scores_df,
        [(*row[:2], score) for row, score in zip(rows, expected_scores)],
        tolerance=1e-6,
    )
    top_anomalies_df = climate.rank_anomalies(observations_df).where("review_rank <= 2")
    top_anomalies_df = top_anomalies_df.selectExpr(
        "ingested_at", "season", "main_cause != 'wind_speed_kmh'"
    )
    assert_rows_equal(
        top_anomalies_df, [(at(hours=600), "DJF", True), (at(), "DJF", True)]
    )


def test_outlier_is_detected_in_small_sample(spark):
    inliers = np.random.default_rng(3).normal([10, 20, 60], [2, 3, 4], (9, 3)).tolist()
    rows = [
        (at(hours=hour), 1.0, 2.0, *metrics)
        for hour, metrics in enumerate([*inliers, [59.0, 390.0, 60.0]])
    ]
    ranked_df = climate.rank_anomalies(
        table(spark, "weather_observations", rows), min_score=10
    )
    assert_rows_equal(ranked_df.select("review_rank", "temperature_c"), [(1, 59.0)])
