"""Compute the minimum wait between a dropoff and the next pickup in the same cell."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    floor,
    isnull,
    lit,
    pmod,
    stack,
    when,
)

from fareline.functions.geo import (
    CELL_COLUMNS,
    dropoff_point,
    has_valid_route,
    pickup_point,
)
from fareline.functions.numbers import floor_to
from fareline.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    to_micros,
)
from fareline.operators.quantiles import exact_quantiles
from fareline.operators.trips import filter_completed_trips
from fareline.session import checkpoint


def waits_by_place_and_hour(trips: DataFrame) -> DataFrame:
    """Return dropoff count, unmatched dropoff count and exact median wait per cell and ``dropoff_hour``.

    Each dropoff is matched to the first pickup at or after it in the same cell, with no time limit, and one pickup may
    match several dropoffs. Unmatched dropoffs are excluded from the median. To limit skew, events are sorted in windows
    partitioned by cell and hour; dropoffs with no match in their own hour fall back to the first pickup of a later one.
    """
    event_time = col("at")
    hour = col("hour")
    dropoffs = col("dropoffs")
    pickup_cols = (*pickup_point().cell(), to_micros(col("pickup_ts")), lit(True))
    dropoff_cols = (*dropoff_point().cell(), to_micros(col("dropoff_ts")), lit(False))
    endpoints = stack(lit(2), *pickup_cols, *dropoff_cols).alias(
        *CELL_COLUMNS, "at", "is_pickup"
    )
    events = checkpoint(
        filter_completed_trips(trips.filter(has_valid_route()))
        .select(endpoints)
        .groupBy(*CELL_COLUMNS, event_time)
        .agg(
            bool_or("is_pickup").alias("has_pickup"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumns(
            {
                "hour": floor_to(event_time, MICROS_PER_HOUR),
                "fare": when(col("has_pickup"), event_time),
            }
        )
        .withColumn(
            "fare",
            F.min("fare").over(
                Window.partitionBy(*CELL_COLUMNS, hour).orderBy(event_time.desc())
            ),
        )
    )
    later_hours = (
        Window.partitionBy(*CELL_COLUMNS)
        .orderBy(hour.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_pickups = events.groupBy(*CELL_COLUMNS, hour).agg(
        F.min("fare").alias("first")
    )
    next_pickups = first_pickups.select(
        *CELL_COLUMNS, hour, F.min("first").over(later_hours).alias("later_fare")
    )

    keys = [*CELL_COLUMNS, "dropoff_hour"]
    dropoff_hour = floor(pmod(event_time, MICROS_PER_DAY) / MICROS_PER_HOUR).alias(
        "dropoff_hour"
    )
    wait_minutes = (
        (coalesce("fare", "later_fare") - event_time) / MICROS_PER_MINUTE
    ).alias("wait")
    dropoff_events = events.filter(dropoffs > 0).join(
        next_pickups, [*CELL_COLUMNS, "hour"]
    )
    waits = checkpoint(
        dropoff_events.select(*CELL_COLUMNS, dropoff_hour, dropoffs, wait_minutes)
    )
    unmatched_count = F.sum(when(isnull("wait"), dropoffs).otherwise(0)).alias(
        "no_next_fare"
    )
    counts = waits.groupBy(*keys).agg(
        F.sum(dropoffs).alias("dropoffs"), unmatched_count
    )
    medians = exact_quantiles(
        waits, keys, {"median_wait_minutes": ("wait", 0.5)}, repeats="dropoffs"
    )
    return counts.join(medians.drop("n_values"), keys, "left")
