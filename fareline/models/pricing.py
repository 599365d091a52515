"""Recommend surge prices and promotions from forecast demand and cab supply."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    greatest,
    hour,
    least,
    lit,
    median,
    sequence,
    struct,
    try_divide,
    when,
)

from fareline.fleet.supply import explode_trip_endpoints
from fareline.functions.geo import CELL_COLUMNS, Point
from fareline.functions.numbers import clamp, floor_to
from fareline.functions.times import MICROS_PER_HOUR, from_micros, to_micros
from fareline.models.forecasts import forecast_cell_hours, hour_start
from fareline.reports.events import event_uplift
from fareline.session import broadcast_if_small, checkpoint

# Smoothing pseudo-count: shrinks an event kind's factor towards 1 until about this many pickups have been observed.
_PRIOR_PICKUPS = 5.0


@dataclass(frozen=True)
class PricePolicy:
    """Settings for the fare multiplier: ``(demand / supply) ** sensitivity``, quantized to ``step`` and clamped."""

    sensitivity: float = 0.5
    step: float = 0.1
    lowest: float = 0.8
    highest: float = 2.5


def plan_prices(
    trips: DataFrame,
    events: DataFrame,
    start: date | None = None,
    days: int = 7,
    policy: PricePolicy = PricePolicy(),
) -> DataFrame:
    """Compute a fare multiplier per cell and hour from ``start``, which defaults to the day after the history ends.

    Demand is the pickup forecast, scaled by the historical uplift of events of the same kind. Supply is the dropoff
    forecast, since each dropoff frees a cab. Both are smoothed by adding the hour's mean demand per cell, which keeps
    low-volume cells at the standard fare.
    """
    time = col("time")
    keys = [
        "is_pickup",
        *CELL_COLUMNS,
        time.cast("date").alias("day"),
        hour(time).alias("hour"),
    ]
    hourly_df = checkpoint(explode_trip_endpoints(trips).groupBy(*keys).count())
    start = start or _find_last_active_day(hourly_df.filter("is_pickup")) + timedelta(1)

    forecast = col("forecast")
    is_pickup = col("is_pickup")
    baseline_df = (
        forecast_cell_hours(hourly_df, ["is_pickup"], start, days)
        .groupBy(*CELL_COLUMNS, hour_start())
        .agg(
            F.sum(when(is_pickup, forecast).otherwise(0.0)).alias("usual_demand"),
            F.sum(when(~is_pickup, forecast).otherwise(0.0)).alias("free_cabs"),
        )
    )
    factors_df = broadcast_if_small(_compute_event_factors(trips, events, start, days))
    cell_factors_df = factors_df.filter(col("cell_x").isNotNull())
    city_factors_df = factors_df.filter(col("cell_x").isNull()).select(
        "hour_start", col("factor").alias("city_factor")
    )
    event_factor = coalesce("factor", lit(1.0)) * coalesce("city_factor", lit(1.0))
    supply_demand_df = (
        baseline_df.join(cell_factors_df, [*CELL_COLUMNS, "hour_start"], "left")
        .join(city_factors_df, "hour_start", "left")
        .select(
            *CELL_COLUMNS,
            "hour_start",
            event_factor.alias("event_factor"),
            (col("usual_demand") * event_factor).alias("demand"),
            "free_cabs",
        )
    )
    return _apply_price_policy(supply_demand_df, policy)


def _find_last_active_day(hourly_df: DataFrame) -> date:
    """Return the last day with at least 10% of the median daily trips, to skip dates from faulty meter clocks."""
    daily_df = hourly_df.groupBy("day").agg(F.sum("count").alias("trips"))
    active_days_df = daily_df.filter(
        col("trips") * 10 >= daily_df.agg(median("trips")).scalar()
    )
    # With no trips the plan is empty, so the fallback date does not matter.
    return active_days_df.agg(F.max("day")).first()[0] or date.today()


def _compute_event_factors(
    trips: DataFrame, events: DataFrame, start: date, days: int
) -> DataFrame:
    """Compute the demand ``factor`` per planned hour and venue cell. The cell is null for citywide events."""
    venue = Point(col("longitude"), col("latitude"))
    start_micros, end_micros = (
        to_micros(lit(day).cast("timestamp_ntz"))
        for day in (start, start + timedelta(days))
    )
    has_venue = venue.is_valid().eqNullSafe(True)
    valid_events_df = events.filter(col("ends_at") > col("starts_at")).withColumns(
        {
            "kind": struct("event_kind", has_venue.alias("has_venue")),
            "opens": greatest(to_micros(col("starts_at")), start_micros),
            "closes": least(to_micros(col("ends_at")) + MICROS_PER_HOUR, end_micros),
        }
    )
    # The uplift baseline uses the following week, so only events that ended over a week ago can be measured.
    past_events_df = valid_events_df.filter(
        col("ends_at").cast("date") < start - timedelta(8)
    )
    kind_factors_df = (
        event_uplift(trips, past_events_df)
        .join(past_events_df.select("event_id", "kind"), "event_id")
        .groupBy("kind")
        .agg(
            (
                (F.sum("trips") + _PRIOR_PICKUPS)
                / (F.sum("usual_trips") + _PRIOR_PICKUPS)
            ).alias("factor")
        )
    )
    hours = sequence(
        floor_to(col("opens"), MICROS_PER_HOUR), col("closes") - 1, lit(MICROS_PER_HOUR)
    )
    cell_cols = [
        when(has_venue, axis).alias(name)
        for axis, name in zip(venue.cell(), CELL_COLUMNS)
    ]
    return (
        valid_events_df.filter(col("opens") < col("closes"))
        .join(kind_factors_df, "kind")
        .withColumn("hour", explode(hours))
        .groupBy(*cell_cols, from_micros(col("hour")).alias("hour_start"))
        .agg(F.max("factor").alias("factor"))
    )


def _apply_price_policy(supply_demand_df: DataFrame, policy: PricePolicy) -> DataFrame:
    smoothing = avg("demand").over(Window.partitionBy("hour_start"))
    multiplier = col("price_multiplier")
    demand_ratio = coalesce(
        try_divide(col("demand") + smoothing, col("free_cabs") + smoothing), lit(1.0)
    )
    # Truncate towards the standard fare so that the price only changes once the imbalance reaches a full step.
    num_steps = ((demand_ratio**policy.sensitivity - 1) / policy.step).cast("long")
    action = (
        when(multiplier > 1, "surge")
        .when(multiplier < 1, "promotion")
        .otherwise("standard")
    )
    clamped_multiplier = clamp(
        F.round(1 + num_steps * policy.step, 4), policy.lowest, policy.highest
    )
    return supply_demand_df.withColumn(
        "price_multiplier", clamped_multiplier
    ).withColumn("action", action)
