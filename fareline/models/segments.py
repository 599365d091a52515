"""Cluster rides into segments by time, location, distance and fare."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    col,
    concat_ws,
    cos,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sin,
    struct,
    when,
)

from fareline.functions.geo import (
    CELL_COLUMNS,
    CELLS_PER_DEGREE,
    METRES_PER_MILE,
    Point,
    dropoff_point,
    has_valid_route,
    pickup_point,
)
from fareline.functions.money import revenue_cents, to_amount
from fareline.functions.times import is_weekend
from fareline.models.features import log_bucket
from fareline.operators.labels import CARD, CASH
from fareline.operators.quantiles import exact_quantiles
from fareline.operators.trips import (
    MAX_TRIP_MILES,
    filter_completed_trips,
    has_plausible_distance,
    has_plausible_fare,
)
from fareline.session import checkpoint

_PROFILE_COLUMNS = (
    "pickup_hour",
    "weekend",
    "length",
    "spend",
    "pickup_ring",
    "dropoff_ring",
)

# Distance thresholds used to label segments.
_SHORT_MILES = 2
_LONG_MILES = 8
_OUTSKIRTS_MILES = 3


def cluster_ride_segments(
    trips: DataFrame, segments: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster plausible trips into one row per segment, largest first, with a description, averages and payment mix.

    K-means runs on ride profiles: combinations of bucketed features, weighted by trip count. The number of profiles is
    bounded, so only the initial aggregation scales with the data.
    """
    profiles_df = checkpoint(_build_ride_profiles(trips))
    if profiles_df.count() <= segments:
        return _summarize_segments(
            profiles_df.withColumn("cluster", struct(*_PROFILE_COLUMNS))
        )
    # Fix the partitioning and row order so that the seeded fit is deterministic.
    features_df = (
        profiles_df.repartition(*_PROFILE_COLUMNS)
        .sortWithinPartitions(*_PROFILE_COLUMNS)
        .withColumn("features", _feature_vector())
    )
    # The block solver fails if initialization finds fewer than k centroids.
    kmeans = KMeans(
        k=segments,
        weightCol="trips",
        predictionCol="cluster",
        solver="row",
        seed=seed,
        tol=0.02,
    )
    return _summarize_segments(kmeans.fit(features_df).transform(features_df))


def _build_ride_profiles(trips: DataFrame) -> DataFrame:
    fare = col("fare_amount")
    payment_type = col("payment_type")
    plausible_df = trips.filter(
        has_valid_route() & has_plausible_distance() & has_plausible_fare()
    )
    cells_df = plausible_df.select(*pickup_point().cell())
    medians = exact_quantiles(
        cells_df, [], {axis: (axis, 0.5) for axis in CELL_COLUMNS}
    ).first()
    centre = Point(
        *((lit(medians[axis]) + 0.5) / CELLS_PER_DEGREE for axis in CELL_COLUMNS)
    )
    rides_df = filter_completed_trips(plausible_df).withColumns(
        {
            name: least(point.metres_to(centre) / METRES_PER_MILE, lit(MAX_TRIP_MILES))
            for name, point in (
                ("pickup_out", pickup_point()),
                ("dropoff_out", dropoff_point()),
            )
        }
    )
    return rides_df.groupBy(
        "pickup_hour",
        is_weekend(col("pickup_date")).cast("int").alias("weekend"),
        log_bucket(col("trip_distance"), 0.5, 32).alias("length"),
        log_bucket(fare, 4, 128).alias("spend"),
        log_bucket(col("pickup_out"), 0.5, 16, per_doubling=1).alias("pickup_ring"),
        log_bucket(col("dropoff_out"), 0.5, 16, per_doubling=1).alias("dropoff_ring"),
    ).agg(
        count("*").alias("trips"),
        count_if(payment_type == CARD).alias("by_card"),
        count_if(payment_type == CASH).alias("in_cash"),
        revenue_cents().alias("cents"),
        *(
            F.sum(name).alias(name)
            for name in (
                "trip_distance",
                "minutes",
                "fare_amount",
                "pickup_out",
                "dropoff_out",
            )
        ),
    )


def _feature_vector() -> Column:
    """Build a profile's feature vector. One unit is about four hours, or 3x the length, fare or distance to centre."""
    scaled_buckets = [
        col("length") / 3,
        col("spend") / 3,
        col("pickup_ring") / 2,
        col("dropoff_ring") / 2,
    ]
    weekend = 2 * col("weekend")
    return array_to_vector(
        array(sin(_hour_angle()), cos(_hour_angle()), weekend, *scaled_buckets)
    )


def _hour_angle() -> Column:
    return (col("pickup_hour") + 0.5) * (2 * math.pi / 24)


def _summarize_segments(profiles_df: DataFrame) -> DataFrame:
    trip_count = col("trips")

    def avg_per_trip(total: Column | str) -> Column:
        return F.round(F.sum(total) / F.sum(trip_count), 6)

    mean_angle = atan2(
        F.sum(trip_count * sin(_hour_angle())), F.sum(trip_count * cos(_hour_angle()))
    )
    segments_df = profiles_df.groupBy("cluster").agg(
        F.sum(trip_count).alias("trips"),
        to_amount(F.sum("cents")).alias("revenue"),
        pmod(floor(mean_angle * 24 / (2 * math.pi)), lit(24)).alias("typical_hour"),
        avg_per_trip(trip_count * col("weekend")).alias("weekend_share"),
        avg_per_trip("trip_distance").alias("avg_miles"),
        avg_per_trip("minutes").alias("avg_minutes"),
        avg_per_trip("fare_amount").alias("avg_fare"),
        avg_per_trip("pickup_out").alias("pickup_miles_from_centre"),
        avg_per_trip("dropoff_out").alias("dropoff_miles_from_centre"),
        avg_per_trip("by_card").alias("card_share"),
        avg_per_trip("in_cash").alias("cash_share"),
        avg_per_trip(trip_count - col("by_card") - col("in_cash")).alias(
            "other_payment_share"
        ),
    )
    return segments_df.select(
        row_number()
        .over(Window.orderBy(desc("trips"), "cluster"))
        .cast("long")
        .alias("segment_no"),
        _segment_kind().alias("kind"),
        _segment_description().alias("description"),
        (trip_count / F.sum(trip_count).over(Window.partitionBy())).alias("trip_share"),
        *segments_df.drop("cluster").columns,
    )


def _segment_kind() -> Column:
    """Classify a segment by the likely purpose of its rides."""
    hour = col("typical_hour")
    return (
        when(col("avg_miles") >= _LONG_MILES, "airport or out-of-town run")
        .when(~hour.between(5, 20), "night out")
        .when(col("weekend_share") > 0.5, "weekend outing")
        .when(hour.between(6, 9) | hour.between(16, 19), "commute")
        .otherwise("errand")
    )


def _segment_description() -> Column:
    """A few words for a dashboard, such as ``long morning rides inbound``."""
    miles = col("avg_miles")
    hour = col("typical_hour")
    pickup_radius = col("pickup_miles_from_centre")
    dropoff_radius = col("dropoff_miles_from_centre")
    length = (
        when(miles < _SHORT_MILES, "short")
        .when(miles < _LONG_MILES, "medium")
        .otherwise("long")
    )
    time_of_day = (
        when(hour.between(5, 10), "morning")
        .when(hour.between(11, 15), "midday")
        .when(hour.between(16, 20), "evening")
        .otherwise("night")
    )
    direction = (
        when(pickup_radius > 1.5 * dropoff_radius, "inbound")
        .when(dropoff_radius > 1.5 * pickup_radius, "outbound")
        .when(
            pickup_radius > greatest(miles, lit(_OUTSKIRTS_MILES)), "in the outskirts"
        )
    )
    return concat_ws(
        " ",
        length,
        when(col("weekend_share") > 0.5, "weekend"),
        time_of_day,
        lit("rides"),
        direction,
    )
