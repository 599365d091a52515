"""Trip-level predictions. Both models train on pickups before a cutoff date and score those on or after it."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import atan2, col, exp, lit, log, pmod, rint, when

from fareline.functions.geo import dropoff_point, has_valid_route, pickup_point
from fareline.functions.numbers import clamp
from fareline.functions.times import is_weekend
from fareline.models import features
from fareline.models.additive import fit_linear_model, fit_logistic_model
from fareline.operators.columns import with_pushdown_barrier
from fareline.operators.labels import CARD, CASH
from fareline.operators.trips import (
    MAX_TRIP_HOURS,
    MAX_TRIP_MILES,
    filter_completed_trips,
    filter_valid_pickup_times,
)
from fareline.schema import DROPOFF_TEXT_COLUMN, PICKUP_TEXT_COLUMN

# Longer rides use faster roads, so duration grows sublinearly with distance. The fit corrects this baseline.
_DISTANCE_EXPONENT = 0.75
_BASELINE_MINUTES_PER_MILE = 7.0


def predict_card_probabilities(trips: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict the probability that a ride is paid by card rather than cash, including rides with a null payment type.

    Tips and totals are excluded to avoid target leakage: tips are only recorded for card payments.
    """
    payment_type = col("payment_type")
    is_training = col("pickup_date") < cutoff_date
    rides_df = filter_valid_pickup_times(
        trips.filter(payment_type.isin(CARD, CASH) | payment_type.isNull())
    )
    feature_cols = [
        features.log_bucket(col("trip_distance"), 0.25, 32),
        features.log_bucket(col("fare_amount"), 2, 128),
        features.hour_and_day_type(),
        is_weekend(col("pickup_date")),
        features.area_id(pickup_point()),
        col("passenger_count"),
        col("ratecodeid"),
    ]
    model = fit_logistic_model(
        rides_df.filter(is_training & payment_type.isNotNull()),
        feature_cols,
        payment_type == CARD,
    )
    scored_df = model.predict(rides_df.filter(~is_training), "card_probability")
    return scored_df.select(
        "vendorid",
        PICKUP_TEXT_COLUMN,
        DROPOFF_TEXT_COLUMN,
        "payment_type",
        "card_probability",
    )


def predict_durations(trips: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict each trip's duration from its pickup time and endpoints, and return it with the actual duration."""
    pickup, dropoff = pickup_point(), dropoff_point()
    rides_df = with_pushdown_barrier(
        filter_completed_trips(trips.filter(has_valid_route())),
        miles=clamp(features.straight_line_miles(), 0.1, MAX_TRIP_MILES),
    )
    miles = col("miles")
    is_training = col("pickup_date") < cutoff_date

    # Implausibly distant endpoints indicate a GPS error and carry no information about the length of the ride.
    distance_term = when(
        miles < MAX_TRIP_MILES, _DISTANCE_EXPONENT * log(miles)
    ).otherwise(1.0)
    heading = atan2(
        dropoff.latitude - pickup.latitude, dropoff.longitude - pickup.longitude
    )
    feature_cols = [
        features.log_bucket(miles, 0.1, MAX_TRIP_MILES),
        features.hour_and_day_type(),
        is_weekend(col("pickup_date")),
        features.area_id(pickup),
        pmod(rint(heading * 8 / math.pi), lit(8)),
    ]
    model = fit_linear_model(
        rides_df.filter(is_training),
        feature_cols,
        log("minutes") - distance_term,
        math.log(_BASELINE_MINUTES_PER_MILE),
    )
    return model.predict(rides_df.filter(~is_training), "rest").select(
        "vendorid",
        PICKUP_TEXT_COLUMN,
        DROPOFF_TEXT_COLUMN,
        col("minutes").alias("trip_minutes"),
        clamp(exp(distance_term + col("rest")), 0.1, 60.0 * MAX_TRIP_HOURS).alias(
            "predicted_minutes"
        ),
    )
