"""Multivariate models of temperature, wind and humidity: climate clustering and anomaly detection."""

import itertools

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    get,
    greatest,
    lit,
    month,
    rint,
    sqrt,
    stddev_pop,
    struct,
)

from obslake.functions.readings import is_plausible
from obslake.functions.times import utc_date
from obslake.operators.observations import distinct_temperature_readings
from obslake.operators.series import with_rank
from obslake.operators.skew import join_with_hot_key_broadcast
from obslake.schema import LOCATION, METRICS, OBSERVATION_COLUMNS
from obslake.sources.scratch import materialize

_CLIMATE_FEATURES = ("mean_temperature_c", "mean_wind_kmh", "mean_humidity_pct")
_KMEANS_SEEDS = range(5)
# A standard deviation below this is rounding error in the means, which standardization must not amplify.
_SPREAD_EPSILON = 1e-9

# Added to each variance so that small fluctuations at a near-constant location do not get extreme scores.
_NOISE_VARIANCE = 1.0
_METRICS_BY_INITIAL = dict(zip("twh", METRICS))
_SEASONS = ("DJF", "MAM", "JJA", "SON")
_METRIC_PAIRS = [
    "".join(pair)
    for pair in itertools.combinations_with_replacement(_METRICS_BY_INITIAL, 2)
]
_AREA_DEGREES = 10
# Prior weight, in readings, for shrinking a location's baseline toward its area's, and an area's toward the global one.
_PRIOR_READINGS = 8

MIN_ANOMALY_SCORE = 4.0


def cluster_climates(
    observations: DataFrame, num_clusters: int = 5, min_readings: int = 24
) -> DataFrame:
    """Cluster locations with k-means on their standardized mean temperature, wind and humidity.

    The fit is retried with a new seed if it leaves a cluster empty or explains less than half of the variance.
    """
    means = [
        avg(metric).alias(name) for metric, name in zip(METRICS, _CLIMATE_FEATURES)
    ]
    climates = (
        _filter_complete_readings(observations)
        .groupBy(*LOCATION)
        .agg(count("*").alias("readings"), *means)
    )
    climates = materialize(
        climates.filter(col("readings") >= min_readings).drop("readings"), "climates"
    )
    num_locations, num_distinct, feature_means, feature_stddevs = climates.agg(
        count("*"),
        count_distinct(*_CLIMATE_FEATURES),
        array(*map(avg, _CLIMATE_FEATURES)),
        array(*map(stddev_pop, _CLIMATE_FEATURES)),
    ).first()
    scaled = [
        (col(name) - mean) / stddev
        for name, mean, stddev in zip(_CLIMATE_FEATURES, feature_means, feature_stddevs)
        if num_locations and stddev > _SPREAD_EPSILON
    ]
    if not scaled or num_clusters == 1:
        return climates.withColumn("cluster_id", lit(0))

    vectors = climates.withColumn("features", array_to_vector(array(*scaled)))
    k, attempts = min(num_clusters, num_distinct), []
    for seed in _KMEANS_SEEDS:
        kmeans = KMeans(
            k=k,
            seed=seed,
            initSteps=2 + seed,
            maxIter=100,
            tol=0.01,
            predictionCol="cluster_id",
        )
        model = kmeans.fit(vectors)
        empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        unexplained_variance = model.summary.trainingCost / (
            num_locations * len(scaled)
        )
        attempts.append((empty_clusters, unexplained_variance, seed, model))
        if not empty_clusters and unexplained_variance <= 0.5:
            break
    return min(attempts)[-1].transform(vectors).drop("features")


def score_observations(observations: DataFrame) -> DataFrame:
    """Compute an anomaly score for each complete, plausible reading, relative to its location and ``season``.

    ``score`` is the Mahalanobis distance from the baseline mean of the three metrics. It is high for an extreme
    value, and also for an unusual combination of normal values, such as heat with saturated air. ``main_cause``
    is the metric least well explained by the other two.

    Every reading gets a score. The fewer readings a location has, the more its mean and covariance shrink toward
    those of its area in that season. Scoring is leave-one-out, so an outlier cannot mask itself in a short series.
    """
    season = get(
        lit(list(_SEASONS)), (month(utc_date("ingested_at")) % 12 / 3).cast("int")
    )
    readings = materialize(
        _filter_complete_readings(observations), "complete-readings"
    ).withColumn("season", season)
    baselines = _compute_seasonal_baselines(readings)
    # (t, w, h) is the deviation from the mean, and (p_t, p_w, p_h) is its product with the cofactor matrix.
    deviations = (
        join_with_hot_key_broadcast(
            readings, baselines, [*LOCATION, "season"], weight="readings"
        )
        .selectExpr(
            "*",
            *(
                f"{metric} - mean_{name} AS {name}"
                for name, metric in _METRICS_BY_INITIAL.items()
            ),
        )
        .selectExpr(
            "*",
            "c_tt * t + c_tw * w + c_th * h AS p_t",
            "c_tw * t + c_ww * w + c_wh * h AS p_w",
            "c_th * t + c_wh * w + c_hh * h AS p_h",
        )
    )
    sq_distance = expr("greatest((t * p_t + w * p_w + h * p_h) / determinant, 0)")
    own_weight = col("own_weight")
    # Use the Sherman-Morrison formula to remove the reading's own contribution from the mean and covariance.
    score = sqrt(
        sq_distance / greatest(1 - own_weight * (1 + sq_distance), lit(_SPREAD_EPSILON))
    )
    metric_scores = [
        struct(
            expr(f"power(p_{name}, 2) / c_{name}{name} AS size"),
            lit(metric).alias("metric"),
        )
        for name, metric in _METRICS_BY_INITIAL.items()
    ]
    main_cause = greatest(*metric_scores)["metric"]
    return deviations.select(
        *OBSERVATION_COLUMNS,
        "season",
        score.alias("score"),
        main_cause.alias("main_cause"),
    )


def rank_anomalies(
    observations: DataFrame, min_score: float = MIN_ANOMALY_SCORE
) -> DataFrame:
    """Return the readings that score above ``min_score``, ranked for review by descending score.

    For normally distributed data, about one reading in 900 scores above 4 by chance.
    """
    anomalies = score_observations(observations).filter(col("score") > min_score)
    ranked = with_rank(
        anomalies,
        [],
        floor(col("score") * -1_000),
        [desc("score"), *OBSERVATION_COLUMNS],
        "review_rank",
    )
    return ranked.select("review_rank", *anomalies.columns)


def _filter_complete_readings(observations: DataFrame) -> DataFrame:
    return distinct_temperature_readings(
        observations.filter(
            is_plausible("wind_speed_kmh") & is_plausible("humidity_pct")
        )
    )


def _compute_seasonal_baselines(readings: DataFrame) -> DataFrame:
    """Compute the metric means and inverse covariance (as cofactors and determinant) per location and season."""
    moments = {name: col(metric) for name, metric in _METRICS_BY_INITIAL.items()}
    moments |= {a + b: moments[a] * moments[b] for a, b in _METRIC_PAIRS}
    sums = readings.groupBy(*LOCATION, "season").agg(
        count("*").alias("readings"),
        *(F.sum(value).alias(name) for name, value in moments.items()),
    )
    area = struct(*(rint(col(name) / _AREA_DEGREES).alias(name) for name in LOCATION))
    location_sums = materialize(sums.withColumn("area", area), "habits")
    covariances = [
        f"{a}{b} - {a} * {b} + {_NOISE_VARIANCE if a == b else 0} AS {a}{b}"
        for a, b in _METRIC_PAIRS
    ]
    baselines = _compute_smoothed_means(location_sums, list(moments)).selectExpr(
        *LOCATION,
        "season",
        "readings",
        "own_weight",
        *(f"{name} AS mean_{name}" for name in _METRICS_BY_INITIAL),
        *covariances,
    )
    return baselines.selectExpr(
        f"* EXCEPT ({', '.join(_METRIC_PAIRS)})",
        "ww * hh - wh * wh AS c_tt",
        "th * wh - tw * hh AS c_tw",
        "tw * wh - th * ww AS c_th",
        "tt * hh - th * th AS c_ww",
        "tw * th - tt * wh AS c_wh",
        "tt * ww - tw * tw AS c_hh",
        "tt * c_tt + tw * c_tw + th * c_th AS determinant",
    )


def _compute_smoothed_means(
    location_sums: DataFrame, sum_columns: list[str]
) -> DataFrame:
    """Convert ``sum_columns`` to means with hierarchical shrinkage: location toward area, and area toward season.

    ``own_weight`` is the weight of a single reading from the location in the resulting means.
    """

    def sum_by(*keys: str) -> DataFrame:
        return location_sums.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in ["readings", *sum_columns])
        )

    def shrink_to_prior(
        group_sums: DataFrame, priors: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        joined = group_sums.join(
            priors.select(*join_keys, struct(*numerators).alias("wide")), join_keys
        )
        weight = col("readings") + _PRIOR_READINGS
        means = {
            name: (value + col("wide")[name] * _PRIOR_READINGS) / weight
            for name, value in numerators.items()
        }
        return joined.withColumns(means).drop("wide")

    numerators = {name: col(name) for name in sum_columns} | {"own_weight": lit(1.0)}
    season_means = sum_by("season").withColumns(
        {name: value / col("readings") for name, value in numerators.items()}
    )
    area_means = shrink_to_prior(
        sum_by("season", "area"), broadcast(season_means), ["season"]
    )
    return shrink_to_prior(location_sums, area_means, ["season", "area"])
