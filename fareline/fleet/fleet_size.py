"""Compute the minimum number of cab shifts needed for each day's trips, assuming cabs wait where they drop off.

A trip needs a new shift exactly when no cab is waiting in its cell, and assigning waiting cabs in FIFO order is
optimal. The result is therefore the number of pickups that find their cell's queue empty, with no trip self-join.

Simulating a busy cell's queue event by event would be one long sequential task. Instead, time is bucketed into slots
as long as the maximum wait, so cabs freed in one slot and carried over all expire during the next. A few summary
statistics then determine the outcome of any interval within a slot, for any number of carried-over cabs:

- ``hailed``, ``freed`` and ``last_chance`` count the interval's pickups, dropoffs and wait expirations;
- ``shortfall`` is the maximum of cumulative pickups minus cumulative dropoffs;
- ``lost`` is the number of cabs that would expire unused if all of the previous slot's cabs were carried over;
- ``worst`` is the maximum of cumulative pickups minus cumulative dropoffs plus the cabs lost so far.

These statistics are rolled up from timestamps to minutes to slots, so only a day's few dozen slots are processed
sequentially.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    stack,
    struct,
)

from fareline.functions.geo import (
    CELL_COLUMNS,
    Point,
    dropoff_point,
    has_valid_route,
    pickup_point,
)
from fareline.functions.numbers import floor_to
from fareline.functions.times import MICROS_PER_MINUTE, to_micros
from fareline.operators.trips import filter_completed_trips

MAX_WAIT = timedelta(minutes=30)

_QUEUE_KEYS = ("pickup_date", *CELL_COLUMNS)


def compute_minimum_fleet(
    trips: DataFrame, max_wait: timedelta = MAX_WAIT
) -> DataFrame:
    """Return the number of ``trips`` and the exact minimum number of ``cabs`` for each pickup date."""
    wait_micros = max_wait // timedelta(microseconds=1)
    events = _build_queue_events(
        filter_completed_trips(trips.filter(has_valid_route())), wait_micros
    )
    bucketed = events.withColumns(
        {
            "slot": floor_to(col("at"), wait_micros),
            "minute": floor_to(col("at"), MICROS_PER_MINUTE),
        }
    )
    # A cab can still take a pickup at the exact time its wait expires, so expirations sort last.
    minute_stats = _combine_intervals(
        bucketed, [*_QUEUE_KEYS, "slot", "minute"], "at", "last_chance"
    )
    slot_stats = _combine_intervals(
        minute_stats.repartition(*_QUEUE_KEYS), [*_QUEUE_KEYS, "slot"], "minute"
    )

    sorted_slots = sort_array(
        collect_list(struct(*slot_stats.drop(*_QUEUE_KEYS).columns))
    )
    zero = lit(0).cast("long")
    queues = slot_stats.groupBy(*_QUEUE_KEYS).agg(
        F.sum("hailed").alias("trips"),
        aggregate(sorted_slots, _state(zero, zero), _advance_queue).alias("outcome"),
    )
    by_date = queues.groupBy("pickup_date")
    return by_date.agg(
        F.sum("trips").alias("trips"), F.sum("outcome.unserved").alias("cabs")
    )


def _build_queue_events(trips: DataFrame, wait_micros: int) -> DataFrame:
    """Return summary statistics for each timestamp at which a queue has a pickup, dropoff or wait expiration."""

    def build_endpoint(point: Point, time_col: str, is_pickup: bool) -> Column:
        return struct(
            *point.cell(),
            col(time_col).alias("time"),
            lit(is_pickup).alias("is_pickup"),
        )

    endpoints = array(
        build_endpoint(pickup_point(), "pickup_ts", True),
        build_endpoint(dropoff_point(), "dropoff_ts", False),
    )
    counts = (
        trips.select("pickup_date", inline(endpoints))
        .groupBy(*_QUEUE_KEYS, "time")
        .agg(
            count_if("is_pickup").alias("hailed"),
            count_if(~col("is_pickup")).alias("freed"),
        )
        .withColumn("at", to_micros(col("time")))
    )

    event_time, pickups, dropoffs, expirations = map(
        col, ("at", "hailed", "freed", "last_chance")
    )
    zero = lit(0).cast("long")
    event_and_expiry_rows = stack(
        lit(2),
        event_time,
        pickups,
        dropoffs,
        zero,
        event_time + wait_micros,
        zero,
        zero,
        dropoffs,
    )
    return (
        counts.select(
            *_QUEUE_KEYS,
            event_and_expiry_rows.alias("at", "hailed", "freed", "last_chance"),
        )
        .filter(pickups + dropoffs + expirations > 0)
        .withColumns(
            {
                "shortfall": pickups - dropoffs,
                "lost": expirations,
                "worst": pickups - dropoffs + expirations,
            }
        )
    )


def _combine_intervals(
    intervals: DataFrame, group_cols: list[str], *order_cols: str
) -> DataFrame:
    """Merge the summary statistics of consecutive intervals into one row per group."""
    preceding_rows = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pickups = col("hailed")
    dropoffs = col("freed")
    expirations = col("last_chance")
    net_pickups = col("lead")
    net_expirations = col("unclaimed")
    shortfall = col("shortfall")
    with_prefix_sums = intervals.withColumns(
        {
            "lead": coalesce(F.sum(pickups - dropoffs).over(preceding_rows), lit(0)),
            "unclaimed": coalesce(
                F.sum(expirations - pickups).over(preceding_rows), lit(0)
            ),
        }
    )
    return (
        with_prefix_sums.withColumn(
            "lost_earlier", F.max(net_expirations + col("lost")).over(preceding_rows)
        )
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("hailed", "freed", "last_chance")),
            F.max(net_pickups + shortfall).alias("shortfall"),
            F.max(net_expirations + col("lost")).alias("lost"),
            F.max(
                net_pickups
                + greatest(
                    shortfall + col("lost_earlier"), net_expirations + col("worst")
                )
            ).alias("worst"),
        )
    )


def _advance_queue(state: Column, slot: Column) -> Column:
    """Advance a queue by one slot. Carried-over cabs are always the most recently freed, so a count is enough state."""
    unserved = greatest(
        slot["shortfall"] - state["waiting"],
        slot["worst"] - slot["last_chance"],
        lit(0),
    )
    served_by_carryover = least(
        state["waiting"], slot["last_chance"] - slot["lost"], slot["hailed"]
    )
    served_by_newly_freed = slot["hailed"] - unserved - served_by_carryover
    return _state(slot["freed"] - served_by_newly_freed, state["unserved"] + unserved)


def _state(waiting: Column, unserved: Column) -> Column:
    return struct(waiting.alias("waiting"), unserved.alias("unserved"))
