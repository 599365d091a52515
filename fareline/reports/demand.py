"""Trip counts by day, hour and week. Trips without a valid pickup time are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    lag,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
    when,
)

from fareline.functions.times import day_type
from fareline.operators.calendars import fill_missing_days
from fareline.operators.trips import filter_valid_pickup_times
from fareline.session import checkpoint


def trips_per_day(trips: DataFrame) -> DataFrame:
    """Count trips per pickup date. Dates without trips are omitted."""
    return (
        filter_valid_pickup_times(trips)
        .groupBy("pickup_date")
        .agg(count("*").alias("trips"))
    )


def trips_per_calendar_day(trips: DataFrame) -> DataFrame:
    """Count trips for every date from the first pickup to the last, filling missing dates with 0."""
    return fill_missing_days(trips_per_day(trips)).fillna(0)


def trips_per_hour(trips: DataFrame) -> DataFrame:
    """Count pickups per hour of day across all dates."""
    return (
        filter_valid_pickup_times(trips)
        .groupBy("pickup_hour")
        .agg(count("*").alias("trips"))
    )


def peak_hours(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` busiest hours of the day, breaking ties by the earlier hour."""
    return trips_per_hour(trips).orderBy(desc("trips"), "pickup_hour").limit(top_n)


def compare_weekdays_to_weekends(trips: DataFrame) -> DataFrame:
    """Compute the average daily trip count for weekdays and for weekends."""
    return (
        trips_per_calendar_day(trips)
        .groupBy(day_type(col("pickup_date")).alias("day_type"))
        .agg(count("*").alias("days"), F.sum("trips").alias("trips"))
        .withColumn("avg_daily_trips", col("trips") / col("days"))
    )


def daily_change(trips: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute the day-over-day change in trips and the trailing moving average over ``window_days`` days."""
    date_window = Window.orderBy("pickup_date")
    return trips_per_calendar_day(trips).withColumns(
        {
            "change": col("trips") - lag("trips").over(date_window),
            "moving_avg": avg("trips").over(
                date_window.rowsBetween(1 - window_days, 0)
            ),
        }
    )


def trips_per_weekday_hour(trips: DataFrame) -> DataFrame:
    """Compute total, average and maximum pickups per weekday (1 is Monday) and hour, including hours without trips."""
    hourly_counts = (
        filter_valid_pickup_times(trips).groupBy("pickup_date", "pickup_hour").count()
    )
    counts_by_hour = map_from_entries(
        collect_list(struct("pickup_hour", "count"))
    ).alias("by_hour")
    hour_grid = fill_missing_days(
        hourly_counts.groupBy("pickup_date").agg(counts_by_hour)
    ).select(
        (weekday("pickup_date") + 1).cast("long").alias("weekday_no"),
        explode(sequence(lit(0).cast("long"), lit(23))).alias("pickup_hour"),
        "by_hour",
    )
    pickups = coalesce(try_element_at("by_hour", "pickup_hour"), lit(0))
    return hour_grid.groupBy("weekday_no", "pickup_hour").agg(
        F.sum(pickups).alias("trips"),
        avg(pickups).alias("avg_trips"),
        F.max(pickups).alias("max_trips"),
    )


def weekly_ridership(trips: DataFrame) -> DataFrame:
    """Compute trips, passengers and week-over-week growth per vendor for every week in the overall date range."""
    day = col("pickup_date")
    riders = col("passenger_count")
    weekly_df = checkpoint(
        filter_valid_pickup_times(trips)
        .groupBy("vendorid", date_sub(day, weekday(day)).alias("week"))
        .agg(
            count("*").alias("trips"),
            F.sum(when(riders.between(1, 9), riders).otherwise(0)).alias("passengers"),
        )
    )
    # Fill gaps: each row generates the missing weeks after it, and a vendor's first row also those before it.
    week = col("week")
    vendor_window = Window.partitionBy("vendorid").orderBy("week")
    first_week = weekly_df.agg(F.min(week)).scalar()
    last_week = weekly_df.agg(F.max(week)).scalar()
    week_ranges = weekly_df.withColumns(
        {
            "since": when(lag(week).over(vendor_window).isNull(), first_week).otherwise(
                week
            ),
            "until": coalesce(date_sub(lead(week).over(vendor_window), 7), last_week),
        }
    )
    day_numbers = sequence(unix_date("since"), unix_date("until"), lit(7))
    week_start = date_from_unix_date("day_number")
    filled_df = week_ranges.withColumn("day_number", explode(day_numbers)).select(
        "vendorid",
        week_start.alias("week_start"),
        *(
            when(week_start == week, col(name)).otherwise(0).alias(name)
            for name in ("trips", "passengers")
        ),
    )
    previous_trips = lag("trips").over(
        Window.partitionBy("vendorid").orderBy("week_start")
    )
    return filled_df.withColumn(
        "growth", try_divide(col("trips") - previous_trips, previous_trips)
    )
