"""Estimate each rate code's tariff from its trips by linear regression."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, when

from fareline.operators.trips import (
    filter_completed_trips,
    has_plausible_distance,
    has_plausible_fare,
)

MIN_TRIPS = 30

# Relative tolerance below which variation is treated as floating-point noise.
_EPSILON = 1e-12


def fit_tariffs(trips: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Fit ``base_fare``, ``per_mile`` and ``per_minute`` for each rate code by least squares, and report the ``rmse``.

    A single aggregation computes the central moments for all codes, and the normal equations are solved in closed form.
    Estimates are null for a code with too few trips, or whose distances and durations are constant or collinear.
    """
    rides_df = filter_completed_trips(
        trips.filter(has_plausible_distance() & has_plausible_fare())
    )
    variables = {
        "d": col("trip_distance"),
        "t": col("minutes"),
        "f": col("fare_amount"),
    }
    moments_df = rides_df.groupBy("ratecodeid").agg(
        count("*").alias("trips"),
        *(avg(value).alias(name) for name, value in variables.items()),
        *(
            covar_pop(variables[left], variables[right]).alias(left + right)
            for left, right in itertools.combinations_with_replacement(variables, 2)
        ),
    )

    # Means, variances and covariances of distance (d), time (t) and fare (f).
    mean_d, mean_t, mean_f, var_d, cov_dt, cov_df, var_t, cov_tf, var_f = map(
        col, moments_df.columns[2:]
    )
    determinant = var_d * var_t - cov_dt * cov_dt
    is_full_rank = (
        (sqrt(var_d) > _EPSILON * mean_d)
        & (sqrt(var_t) > _EPSILON * mean_t)
        & (determinant > _EPSILON * var_d * var_t)
    )
    divisor = when((col("trips") >= min_trips) & is_full_rank, determinant)
    per_mile = (cov_df * var_t - cov_tf * cov_dt) / divisor
    per_minute = (cov_tf * var_d - cov_df * cov_dt) / divisor
    estimates = {
        "base_fare": mean_f - per_mile * mean_d - per_minute * mean_t,
        "per_mile": per_mile,
        "per_minute": per_minute,
        "rmse": sqrt(F.abs(var_f - per_mile * cov_df - per_minute * cov_tf)),
    }
    return moments_df.select(
        "ratecodeid",
        "trips",
        *(F.round(value, 4).alias(name) for name, value in estimates.items()),
    )
