"""Streaming demand aggregates per grid cell.

Trips can arrive days or weeks late and must still be counted, so no watermark can close a window and Spark's state
store would grow without bound. The output table holds the state instead: each micro-batch is aggregated independently
and merged into the day partitions it affects.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, window
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.geo import CELL_COLUMNS
from fareline.operators.spells import merge_sessions
from fareline.operators.trips import filter_valid_pickup_locations
from fareline.sinks.summary_table import SummaryTable
from fareline.streaming import runner

WINDOW_LENGTH = "60 minutes"
WINDOW_STEP = "15 minutes"

# Maximum gap (inclusive) between consecutive pickups in the same session.
SESSION_GAP = timedelta(minutes=10)


def get_window_counts_table(spark: SparkSession, path: str) -> SummaryTable:
    schema = "cell_x bigint, cell_y bigint, window_start timestamp_ntz, trips bigint"
    return SummaryTable(spark, path, schema, day_of="window_start")


def track_sliding_demand(
    trips: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain per-cell pickup counts in :func:`get_window_counts_table`, in 1-hour windows sliding by 15 minutes."""
    runner.claim_output(trips.sparkSession, path, checkpoint)
    table = get_window_counts_table(trips.sparkSession, path)

    def write_batch(pickups: DataFrame, batch_id: int) -> None:
        # Pre-aggregate per slide interval so that only the counts are expanded into the overlapping windows.
        step_counts = pickups.groupBy(
            *CELL_COLUMNS, window("pickup_ts", WINDOW_STEP)["start"].alias("step")
        ).count()
        window_start = window("step", WINDOW_LENGTH, WINDOW_STEP)["start"].alias(
            "window_start"
        )
        window_counts = step_counts.select(
            *CELL_COLUMNS, window_start, col("count").alias("trips")
        )
        table.add(f"batch_{batch_id}", window_counts, [*CELL_COLUMNS, "window_start"])

    return runner.start(
        _select_pickups(trips).writeStream.foreachBatch(write_batch), checkpoint, every
    )


def track_busy_spells(
    trips: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally sessionize the pickups in each cell. Read the result with :func:`read_busy_sessions`.

    Pickups in the same tumbling window of length :data:`SESSION_GAP` always belong to one session, so they are
    pre-aggregated. This leaves only a few hundred rows per day to sort, even for the busiest cell.
    """
    runner.claim_output(trips.sparkSession, path, checkpoint)
    table = _get_daily_sessions_table(trips.sparkSession, path)

    def merge_daily_sessions(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(new_df).withColumn(
            "day", col("first_pickup").cast("date")
        )
        return merge_sessions(combined_df, [*CELL_COLUMNS, "day"], SESSION_GAP).drop(
            "day"
        )

    def write_batch(pickups: DataFrame, batch_id: int) -> None:
        partial_sessions = pickups.groupBy(
            *CELL_COLUMNS, window("pickup_ts", f"{SESSION_GAP.seconds} seconds")
        ).agg(
            F.min("pickup_ts").alias("first_pickup"),
            F.max("pickup_ts").alias("last_pickup"),
            count("*").alias("trips"),
        )
        table.apply(
            f"batch_{batch_id}", partial_sessions.drop("window"), merge_daily_sessions
        )

    return runner.start(
        _select_pickups(trips).writeStream.foreachBatch(write_batch), checkpoint, every
    )


def read_busy_sessions(
    spark: SparkSession, path: str, min_pickups: int = 2
) -> DataFrame:
    """Read sessions with at least ``min_pickups`` pickups, merging the few that were split at midnight for storage."""
    sessions = _get_daily_sessions_table(spark, path).read()
    gap = lit(SESSION_GAP)
    near_midnight = (col("first_pickup") - gap).cast("date") != (
        col("last_pickup") + gap
    ).cast("date")
    merged = sessions.filter(~near_midnight).unionByName(
        merge_sessions(sessions.filter(near_midnight), CELL_COLUMNS, SESSION_GAP)
    )
    return merged.filter(col("trips") >= min_pickups)


def _get_daily_sessions_table(spark: SparkSession, path: str) -> SummaryTable:
    schema = "cell_x bigint, cell_y bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz, trips bigint"
    return SummaryTable(spark, path, schema, day_of="first_pickup")


def _select_pickups(trips: DataFrame) -> DataFrame:
    return filter_valid_pickup_locations(trips).select(*CELL_COLUMNS, "pickup_ts")
