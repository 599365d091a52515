"""Multivariate anomaly detection for trips.

A fare of 60 and a one-mile ride are each normal, but the combination is not. Log-transformed fare, metered distance,
duration and straight-line distance are modelled as one multivariate Gaussian per rate code. A trip's score is its
Mahalanobis distance from that distribution, increased if its route is rare or a feature is invalid.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    elt,
    greatest,
    isnull,
    lit,
    log10,
    log1p,
    rint,
    sqrt,
    struct,
    when,
)

from fareline.functions.geo import dropoff_point, pickup_point
from fareline.functions.numbers import is_finite
from fareline.models import features
from fareline.operators.columns import with_pushdown_barrier
from fareline.operators.joins import join_lookup_table
from fareline.operators.trips import duration_minutes, with_trip_times
from fareline.session import broadcast_if_small, checkpoint

# Trips scoring at or above this threshold are flagged for review.
ANOMALY_THRESHOLD = 6.0

# Each feature is conditioned on the preceding ones, so the largest deviation identifies the likely cause.
ANOMALY_FEATURES = ("route_length", "distance", "duration", "fare")

# Pseudo-count that shrinks each rate code towards the pooled distribution, which therefore dominates for rare codes.
_PRIOR_TRIPS = 20

# The Gaussians are fitted to a histogram of the log features, so refitting does not rescan the trips.
_BINS_PER_UNIT = 16

# Outlier cutoff for each refit: trips scoring above it are excluded.
_TRIM_THRESHOLDS = (3.0, 4.0, 4.0)

# Without a floor on the standard deviation, a one-cent difference from a flat fare would get an infinite score.
_MIN_STDDEV = 0.08

_ROUTE_KEYS = ["from_area", "to_area"]


def score_trips(trips: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``is_suspect`` and ``main_reason`` (null unless suspect) to every trip."""
    binned_cols = [
        (rint(col(name) * _BINS_PER_UNIT) / _BINS_PER_UNIT).alias(name)
        for name in ANOMALY_FEATURES
    ]
    counts_df = _with_log_features(trips).groupBy("rate", *binned_cols).count()
    is_valid = sum(map(col, ANOMALY_FEATURES)).isNotNull()
    histogram_df = checkpoint(
        counts_df.withColumn(
            "weight", when(is_valid, col("count")).otherwise(0)
        ).fillna(0.0)
    )
    deviations_df = _with_deviations(
        _with_log_features(_with_route_rarity(trips)),
        _fit_robust_gaussians(histogram_df),
    )

    feature_scores = [
        when(isnull(name), ANOMALY_THRESHOLD).otherwise(F.abs(f"{name}_deviation"))
        for name in ANOMALY_FEATURES
    ]
    reasons = [
        when(isnull(name), f"unusable_{name}").otherwise(f"odd_{name}")
        for name in ANOMALY_FEATURES
    ]
    components = col("evidence")
    score = (
        rint(1000 * sqrt(aggregate(components, lit(0.0), lambda acc, x: acc + x * x)))
        / 1000
    )
    main_reason = elt(
        array_position(components, array_max(components)).cast("int"),
        *reasons,
        lit("rare_route"),
    )
    scored_df = deviations_df.withColumn(
        "evidence", array(*feature_scores, "rarity")
    ).select(
        *trips.columns, score.alias("anomaly_score"), main_reason.alias("main_reason")
    )
    is_suspect = col("anomaly_score") >= ANOMALY_THRESHOLD
    return scored_df.withColumns(
        {"main_reason": when(is_suspect, col("main_reason")), "is_suspect": is_suspect}
    )


def _with_log_features(trips: DataFrame) -> DataFrame:
    """Add the log-transformed features (null if invalid) and ``rate``, the join key for the fitted Gaussians."""
    # A refund is the negation of a real ride, so use the absolute fare.
    raw_features = (
        features.straight_line_miles(),
        col("trip_distance"),
        duration_minutes(),
        F.abs("fare_amount"),
    )
    log_features = {
        name: when(is_finite(col(name)) & (col(name) >= 0), log1p(name))
        for name in ANOMALY_FEATURES
    }
    # Wrap the rate code in a struct to make the join null-safe.
    rate_key = struct("ratecodeid")
    return with_pushdown_barrier(
        with_trip_times(trips), **dict(zip(ANOMALY_FEATURES, raw_features))
    ).withColumns({**log_features, "rate": rate_key})


def _with_route_rarity(trips: DataFrame) -> DataFrame:
    """Add ``rarity``: log10 of the ratio between the trip counts of the busiest area-to-area route and this route."""
    endpoints = zip(_ROUTE_KEYS, (pickup_point(), dropoff_point()))
    keyed_df = trips.withColumns(
        {name: coalesce(features.area_id(point), lit(0)) for name, point in endpoints}
    )
    route_counts_df = keyed_df.groupBy(*_ROUTE_KEYS).count()
    rarity = log10(route_counts_df.agg(F.max("count")).scalar() / col("count")).alias(
        "rarity"
    )
    return keyed_df.join(
        broadcast_if_small(route_counts_df.select(*_ROUTE_KEYS, rarity)),
        _ROUTE_KEYS,
        "left",
    )


def _fit_robust_gaussians(histogram_df: DataFrame) -> DataFrame:
    """Fit the Gaussians iteratively, trimming the previous fit's outliers so they do not inflate the covariance."""
    gaussians_df = _fit_gaussians(histogram_df)
    squared_score = sum(col(f"{name}_deviation") ** 2 for name in ANOMALY_FEATURES)
    for threshold in _TRIM_THRESHOLDS:
        weight = when(squared_score <= threshold**2, col("weight")).otherwise(0)
        gaussians_df = _fit_gaussians(
            _with_deviations(histogram_df, gaussians_df).withColumn("weight", weight)
        )
    return gaussians_df


def _fit_gaussians(histogram_df: DataFrame) -> DataFrame:
    """Fit one Gaussian per ``rate``. Feature i has mean ``mean_i`` and Cholesky factor entries ``root_i_j``."""
    pairs = [(i, j) for i in range(len(ANOMALY_FEATURES)) for j in range(i + 1)]
    moments = {f"mean_{i}": col(name) for i, name in enumerate(ANOMALY_FEATURES)}
    moments |= {
        f"product_{i}_{j}": col(ANOMALY_FEATURES[i]) * col(ANOMALY_FEATURES[j])
        for i, j in pairs
    }
    weight = col("weight")
    weighted_sums = (F.sum(weight * term).alias(name) for name, term in moments.items())
    sums_df = checkpoint(
        histogram_df.groupBy("rate").agg(F.sum(weight).alias("weight"), *weighted_sums)
    )
    pooled = sums_df.agg(
        *(
            (F.sum(name) / greatest(F.sum(weight), lit(1))).alias(name)
            for name in moments
        )
    ).first()
    gaussians_df = sums_df.withColumns(
        {
            name: (col(name) + _PRIOR_TRIPS * lit(pooled[name]))
            / (weight + _PRIOR_TRIPS)
            for name in moments
        }
    )
    for i, j in pairs:
        covariance = col(f"product_{i}_{j}") - col(f"mean_{i}") * col(f"mean_{j}")
        residual = covariance - sum(
            col(f"root_{i}_{k}") * col(f"root_{j}_{k}") for k in range(j)
        )
        cholesky_entry = (
            sqrt(residual + _MIN_STDDEV**2)
            if i == j
            else residual / col(f"root_{j}_{j}")
        )
        gaussians_df = gaussians_df.withColumn(f"root_{i}_{j}", cholesky_entry)
    return checkpoint(
        gaussians_df.drop("weight", *(f"product_{i}_{j}" for i, j in pairs))
    )


def _with_deviations(df: DataFrame, gaussians_df: DataFrame) -> DataFrame:
    """Add ``<feature>_deviation``, the z-score conditional on the preceding features. Invalid features get 0."""
    df = join_lookup_table(df, gaussians_df, "rate", ANOMALY_FEATURES)
    for i, name in enumerate(ANOMALY_FEATURES):
        explained = sum(
            col(f"root_{i}_{j}") * col(f"{ANOMALY_FEATURES[j]}_deviation")
            for j in range(i)
        )
        deviation = (col(name) - col(f"mean_{i}") - explained) / col(f"root_{i}_{i}")
        df = df.withColumn(f"{name}_deviation", coalesce(deviation, lit(0.0)))
    return df
