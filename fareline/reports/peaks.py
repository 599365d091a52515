"""Sliding-window demand peaks and peak trip concurrency.

Both reports use a sweep-line algorithm with microsecond precision. No window partition holds more than one minute of
distinct timestamps: the sweep runs within each minute, and the results are then combined using per-minute totals.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    stack,
    struct,
)

from fareline.functions.numbers import floor_to
from fareline.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    from_micros,
    to_micros,
)
from fareline.operators.columns import with_pushdown_barrier
from fareline.operators.trips import filter_completed_trips, filter_valid_pickup_times


def busiest_sixty_minutes(trips: DataFrame) -> DataFrame:
    """Find each day's busiest 60-minute window starting at a pickup, breaking ties by the earliest start.

    The count for a window that starts mid-minute is the total of the 60 whole minute buckets from that minute, minus
    the pickups before the start offset in the first bucket, plus the pickups before the same offset in the 61st.
    """
    minute = col("minute")
    offset = col("offset")
    pickups = col("count")
    ts_counts = (
        filter_valid_pickup_times(trips)
        .groupBy("pickup_ts")
        .count()
        .withColumn("at", to_micros(col("pickup_ts")))
    )

    # Emit two deltas per timestamp: negative for windows starting in its minute, positive for those an hour earlier.
    minute_start = floor_to(col("at"), MICROS_PER_MINUTE)
    deltas = ts_counts.select(
        (col("at") - minute_start).alias("offset"),
        stack(
            lit(2), minute_start, -pickups, minute_start - MICROS_PER_HOUR, pickups
        ).alias("minute", "change"),
    )
    preceding_window = (
        Window.partitionBy(minute)
        .orderBy(offset)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    net_change = coalesce(F.sum("change").over(preceding_window), lit(0))
    candidate_starts = deltas.withColumn("gain", net_change).filter(col("change") < 0)
    minute_stats = candidate_starts.groupBy(minute).agg(
        F.sum(-col("change")).alias("count"),
        F.max(struct("gain", (-offset).alias("earliness"))).alias("best"),
    )

    # Replicate each day's first hour into the previous day's partition, for windows that cross midnight.
    days = array_distinct(
        array(
            floor_to(minute, MICROS_PER_DAY),
            floor_to(minute - MICROS_PER_HOUR, MICROS_PER_DAY),
        )
    )
    next_hour_window = (
        Window.partitionBy("day").orderBy(minute).rangeBetween(0, MICROS_PER_HOUR - 1)
    )
    window_counts = (
        minute_stats.withColumn("day", explode(days))
        .withColumn("trips", F.sum(pickups).over(next_hour_window) + col("best.gain"))
        .filter(col("day") == floor_to(minute, MICROS_PER_DAY))
    )
    start = minute - col("best.earliness")
    daily_peaks = window_counts.groupBy("day").agg(
        from_micros(max_by(start, struct("trips", -start))).alias("window_start"),
        F.max("trips").alias("trips"),
    )
    return daily_peaks.select(
        col("window_start").cast("date").alias("pickup_date"), "window_start", "trips"
    )


def concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute active trips, peak concurrency and total trip time within each clock hour.

    Trips are split at hour boundaries, so each hour's running count starts at zero and is independent of other hours.
    """
    hour = col("hour")
    ts = col("at")
    delta = col("change")
    start, end = col("begins"), col("ends")
    intervals = with_pushdown_barrier(
        filter_completed_trips(trips),
        begins=to_micros(col("pickup_ts")),
        ends=to_micros(col("dropoff_ts")),
    )
    hours = sequence(
        floor_to(start, MICROS_PER_HOUR),
        floor_to(end - 1, MICROS_PER_HOUR),
        lit(MICROS_PER_HOUR),
    )
    sweep_events = (
        intervals.withColumn("hour", explode(hours))
        .select(
            hour,
            stack(lit(2), greatest(start, hour), lit(1), end, lit(-1)).alias(
                "at", "change"
            ),
        )
        .filter(ts < hour + MICROS_PER_HOUR)
    )
    ts_deltas = sweep_events.groupBy(ts).agg(
        F.sum(delta).alias("change"), count_if(delta > 0).alias("started")
    )

    micros_to_hour_end = (floor_to(ts, MICROS_PER_HOUR) + MICROS_PER_HOUR - ts).cast(
        "decimal(10,0)"
    )
    minute_stats = (
        ts_deltas.withColumn("minute", floor_to(ts, MICROS_PER_MINUTE))
        .withColumn(
            "level", F.sum(delta).over(Window.partitionBy("minute").orderBy(ts))
        )
        .groupBy("minute")
        .agg(
            F.sum(delta).alias("change"),
            F.max("level").alias("highest"),
            F.sum("started").alias("started"),
            F.sum(delta * micros_to_hour_end).alias("busy"),
        )
        .withColumn("hour", floor_to(col("minute"), MICROS_PER_HOUR))
    )
    active_at_minute_start = (
        F.sum(delta).over(Window.partitionBy(hour).orderBy("minute")) - delta
    )
    hourly_stats = (
        minute_stats.withColumn("peak", active_at_minute_start + col("highest"))
        .groupBy(hour)
        .agg(
            F.sum("started").alias("trips"),
            F.max("peak").alias("peak_trips"),
            (F.sum("busy") / MICROS_PER_SECOND).cast("double").alias("busy_seconds"),
        )
    )
    return hourly_stats.select(
        from_micros(hour).alias("hour_start"), "trips", "peak_trips", "busy_seconds"
    )
