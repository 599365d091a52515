"""Impact of special events on demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    lag,
    lit,
    size,
    try_divide,
    weekday,
    when,
)

from fareline.functions.geo import Point, pickup_point
from fareline.operators.calendars import collect_distinct_days
from fareline.operators.trips import filter_valid_pickup_times
from fareline.reports.demand import trips_per_calendar_day
from fareline.session import broadcast_if_small


def detect_demand_anomalies(
    trips: DataFrame, events: DataFrame, weeks: int = 4, tolerance: float = 0.25
) -> DataFrame:
    """Compare each day's trip count with the median for the same weekday in the ``weeks`` before and after it."""
    weekday_window = Window.partitionBy(weekday("pickup_date")).orderBy("pickup_date")
    baseline_counts = [
        lag("trips", offset).over(weekday_window)
        for offset in range(-weeks, weeks + 1)
        if offset
    ]
    daily_df = trips_per_calendar_day(trips).withColumn(
        "others", array(*baseline_counts)
    )

    sorted_counts = array_sort(array_compact("others"))
    mid = (size(sorted_counts) - 1) / 2
    median = (
        get(sorted_counts, floor(mid).cast("int"))
        + get(sorted_counts, ceil(mid).cast("int"))
    ) / 2
    demand_level = (
        when(col("trips") > (1 + tolerance) * median, "high")
        .when(col("trips") < (1 - tolerance) * median, "low")
        .otherwise("normal")
    )
    event_counts = events.groupBy(
        col("starts_at").cast("date").alias("pickup_date")
    ).count()
    return daily_df.join(event_counts, "pickup_date", "left").select(
        "pickup_date",
        "trips",
        median.alias("usual_trips"),
        demand_level.alias("verdict"),
        coalesce("count", lit(0)).alias("event_count"),
    )


def event_uplift(
    trips: DataFrame, events: DataFrame, radius_metres: float = 500
) -> DataFrame:
    """Compare pickups near each event, up to an hour after it ends, with the same hours a week before and after.

    An event without a valid venue is treated as citywide. Each time window, however long, is exploded to one row per
    pickup date it overlaps. This turns the range join into an equi-join on date, so a pickup is only compared with
    the windows for its own day.
    """
    offset = col("weeks") * expr("INTERVAL 7 DAYS")
    window_days = F.filter(
        "days",
        lambda day: day.between(col("opens").cast("date"), col("closes").cast("date")),
    )
    valid_events = events.filter(col("ends_at") > col("starts_at"))
    event_windows = (
        valid_events.withColumn("weeks", explode(lit([-1, 0, 1])))
        .withColumns(
            {
                "opens": col("starts_at") + offset,
                "closes": expr("ends_at + INTERVAL 1 HOUR") + offset,
            }
        )
        .withColumn("days", collect_distinct_days(filter_valid_pickup_times(trips)))
        .withColumn("pickup_date", explode(window_days))
        .select(
            "pickup_date",
            "event_id",
            "weeks",
            "opens",
            "closes",
            "longitude",
            "latitude",
        )
    )

    venue = Point(col("longitude"), col("latitude"))
    pickup = pickup_point()
    ts = col("pickup_ts")
    is_nearby = pickup.is_valid() & (pickup.metres_to(venue) <= radius_metres)
    is_match = (
        (ts >= col("opens"))
        & (ts < col("closes"))
        & when(venue.is_valid(), is_nearby).otherwise(True)
    )
    pickup_counts = (
        filter_valid_pickup_times(trips)
        .join(broadcast_if_small(event_windows), "pickup_date")
        .filter(is_match)
        .groupBy("event_id")
        .agg(
            count_if(col("weeks") == 0).alias("trips"),
            (count_if(col("weeks") != 0) / 2).alias("usual_trips"),
        )
    )
    event_totals = (
        valid_events.select("event_id")
        .join(pickup_counts, "event_id", "left")
        .fillna(0)
    )
    return event_totals.withColumn("uplift", try_divide("trips", "usual_trips"))
