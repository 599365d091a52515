"""Measure cab surpluses and shortages by cell, and plan the moves of idle cabs that rebalance them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from fareline.functions.geo import (
    CELL_COLUMNS,
    Point,
    dropoff_point,
    has_valid_route,
    pickup_point,
)
from fareline.functions.times import dropoff_time, hour_of, pickup_time
from fareline.operators.transport import DEFAULT_TOLERANCE, optimize_moves
from fareline.operators.trips import filter_valid_pickup_times

# Trips longer than this Manhattan distance, in cells, are treated as GPS errors.
MAX_TRIP_STEPS = 50


def explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Return one row per pickup or dropoff with a valid time and location: its cell, ``time`` and ``is_pickup``."""

    def build_endpoint(point: Point, time: Column, is_pickup: bool) -> Column:
        endpoint = struct(
            *point.cell(), time.alias("time"), lit(is_pickup).alias("is_pickup")
        )
        return when(point.is_valid(), endpoint)

    endpoints = array(
        build_endpoint(pickup_point(), pickup_time(), True),
        build_endpoint(dropoff_point(), dropoff_time(), False),
    )
    return trips.select(inline(endpoints)).filter(col("time").isNotNull())


def compute_supply_gap(trips: DataFrame) -> DataFrame:
    """Compute pickups minus dropoffs per cell and hour of the day, with a running total since midnight."""
    counts = (
        explode_trip_endpoints(trips)
        .groupBy(*CELL_COLUMNS, hour_of(col("time")).alias("hour_of_day"))
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("gap", col("pickups") - col("dropoffs"))
    )
    return counts.withColumn(
        "gap_so_far",
        F.sum("gap").over(Window.partitionBy(*CELL_COLUMNS).orderBy("hour_of_day")),
    )


def plan_rebalancing_moves(
    trips: DataFrame,
    max_steps: int = MAX_TRIP_STEPS,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Plan moves of idle cabs for each hour of the day that leave no cell with a surplus or a shortage.

    The initial feasible solution returns every cab to its pickup cell. It is optimized until the total distance is
    provably within ``tolerance`` of the optimum. The optimization cost scales with the area, not the number of trips.
    """
    (from_x, from_y), (to_x, to_y) = dropoff_point().cell("from"), pickup_point().cell(
        "to"
    )
    manhattan_distance = when(
        has_valid_route(), F.abs(from_x - to_x) + F.abs(from_y - to_y)
    )
    valid_trips = filter_valid_pickup_times(trips).filter(
        manhattan_distance <= max_steps
    )
    return_moves = valid_trips.select(
        "pickup_hour", from_x, from_y, to_x, to_y, lit(1).alias("amount")
    )
    return optimize_moves(return_moves, "pickup_hour", tolerance).withColumnRenamed(
        "amount", "cabs"
    )
