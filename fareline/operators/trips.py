"""Trip filters and derived columns shared by reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from fareline.functions.geo import pickup_point
from fareline.functions.times import dropoff_time, hour_of, pickup_time
from fareline.operators.columns import with_pushdown_barrier

# Values beyond these limits are treated as meter errors.
MAX_TRIP_HOURS = 3
MAX_TRIP_MILES = 100
MAX_FARE = 500


def with_trip_times(trips: DataFrame) -> DataFrame:
    """Add ``pickup_ts``, ``dropoff_ts``, ``pickup_date`` and ``pickup_hour``, null where a time is invalid."""
    return _with_pickup_date_and_hour(
        trips.withColumns({"pickup_ts": pickup_time(), "dropoff_ts": dropoff_time()})
    )


def filter_valid_pickup_times(trips: DataFrame) -> DataFrame:
    """Keep trips with a valid pickup time, adding ``pickup_ts``, ``pickup_date`` and ``pickup_hour``."""
    return _with_pickup_date_and_hour(
        with_pushdown_barrier(trips, pickup_ts=pickup_time()).filter(
            col("pickup_ts").isNotNull()
        )
    )


def filter_valid_pickup_locations(trips: DataFrame) -> DataFrame:
    """Apply :func:`filter_valid_pickup_times` to trips with a valid pickup point, adding ``cell_x`` and ``cell_y``."""
    point = pickup_point()
    return filter_valid_pickup_times(trips.filter(point.is_valid())).select(
        "*", *point.cell()
    )


def filter_completed_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a plausible duration, adding the :func:`with_trip_times` columns and the duration in ``minutes``."""
    completed_df = with_pushdown_barrier(
        trips, pickup_ts=pickup_time(), dropoff_ts=dropoff_time()
    ).filter(has_plausible_duration())
    return _with_pickup_date_and_hour(completed_df).withColumn(
        "minutes", duration_minutes()
    )


def has_plausible_duration() -> Column:
    """Return whether ``dropoff_ts`` is after ``pickup_ts`` by at most three hours; null if either is null."""
    pickup = col("pickup_ts")
    dropoff = col("dropoff_ts")
    return (dropoff > pickup) & (
        dropoff - pickup <= expr(f"INTERVAL {MAX_TRIP_HOURS} HOURS")
    )


def has_plausible_distance() -> Column:
    return (col("trip_distance") > 0) & (col("trip_distance") < MAX_TRIP_MILES)


def has_plausible_fare() -> Column:
    return (col("fare_amount") > 0) & (col("fare_amount") < MAX_FARE)


def duration_minutes() -> Column:
    """Return the minutes from ``pickup_ts`` to ``dropoff_ts``, with sub-second precision."""
    return (col("dropoff_ts") - col("pickup_ts")).cast("decimal(18,6)").cast(
        "double"
    ) / 60


def _with_pickup_date_and_hour(trips: DataFrame) -> DataFrame:
    pickup = col("pickup_ts")
    return trips.withColumns(
        {"pickup_date": pickup.cast("date"), "pickup_hour": hour_of(pickup)}
    )
