"""Fare, duration and speed statistics for trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from fareline.functions.money import AMOUNT_LIMIT
from fareline.functions.times import day_type
from fareline.operators.quantiles import exact_quantiles
from fareline.operators.trips import (
    MAX_TRIP_MILES,
    filter_completed_trips,
    has_plausible_distance,
)


def profile_by_distance(trips: DataFrame) -> DataFrame:
    """Compute trip count, share of the band, exact median fare and tip rate per distance band and payment type."""
    fare = col("fare_amount")
    tip = col("tip_amount")
    miles = col("trip_distance")
    distance_band = (
        when(miles < 0, "unknown")
        .when(miles < 2, "short")
        .when(miles < 5, "medium")
        .when(miles < MAX_TRIP_MILES, "long")
        .otherwise("unknown")
    )
    keys = ["distance_band", "payment_type"]
    paid_trips = trips.filter(
        (fare >= 0.01) & (fare < AMOUNT_LIMIT) & (tip >= 0) & (tip < AMOUNT_LIMIT)
    )
    banded_df = paid_trips.withColumn("distance_band", distance_band)

    totals = banded_df.groupBy(*keys).agg(
        count("*").alias("trips"), (F.sum(tip) / F.sum(fare)).alias("tip_rate")
    )
    shares = totals.withColumn(
        "trip_share",
        col("trips") / F.sum("trips").over(Window.partitionBy("distance_band")),
    )
    medians = exact_quantiles(banded_df, keys, {"median_fare": ("fare_amount", 0.5)})
    keyed_medians = medians.select(struct(*keys).alias("group"), "median_fare")
    return shares.join(keyed_medians, struct(*keys) == col("group")).select(
        *keys, "trips", "trip_share", "median_fare", "tip_rate"
    )


def speed_by_hour(trips: DataFrame) -> DataFrame:
    """Compute exact median and p90 duration and median speed by hour, for weekdays and weekends."""
    valid_trips = filter_completed_trips(
        trips.filter(has_plausible_distance())
    ).withColumns(
        {
            "day_type": day_type(col("pickup_date")),
            "mph": col("trip_distance") / (col("minutes") / 60),
        }
    )
    quantiles = {
        "median_minutes": ("minutes", 0.5),
        "p90_minutes": ("minutes", 0.9),
        "median_mph": ("mph", 0.5),
    }
    return exact_quantiles(
        valid_trips, ["day_type", "pickup_hour"], quantiles
    ).withColumnRenamed("n_values", "trips")
