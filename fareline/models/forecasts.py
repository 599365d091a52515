"""Forecasts of daily revenue and hourly demand per grid cell."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    pmod,
    rint,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from fareline.functions.geo import CELL_COLUMNS
from fareline.functions.money import revenue_cents, to_amount
from fareline.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    from_micros,
    is_weekend,
)
from fareline.operators.trips import (
    filter_valid_pickup_locations,
    filter_valid_pickup_times,
)
from fareline.session import checkpoint

# Ages in days at which a weight decays to half: for the current level, and for the trend and weekly seasonality.
RECENT_DAYS, SEASON_DAYS = 28, 112


def forecast_days(
    daily_df: DataFrame, group_cols: Sequence[str], start: date, days: int
) -> DataFrame:
    """Forecast each series of ``value`` by ``day`` for ``days`` days from ``start``, as ``day`` and ``forecast``.

    All series share one weekly seasonality, and each has its own level and trend. Every day before ``start`` is used,
    with a weight that decays with age. Missing days are filled with 0, but a gap across all series is weighted as at
    most one week, since it more likely means missing records than zero demand.
    """
    age, value = col("age"), col("value")
    history_df = daily_df.select(
        *group_cols, datediff(lit(start), "day").alias("age"), value
    ).filter(age > 0)
    calendar_df = checkpoint(_build_weighted_calendar(history_df))
    series_df = (
        history_df.groupBy(*group_cols)
        .count()
        .withColumn("span", calendar_df.agg(F.max(age)).scalar())
    )
    zeros_df = series_df.select(
        *group_cols,
        explode(sequence(lit(1), "span")).alias("age"),
        lit(0).alias("value"),
    )
    filled_df = (
        history_df.unionByName(zeros_df)
        .groupBy(*group_cols, "age")
        .agg(F.sum(value).alias("value"))
        .join(calendar_df, "age")
    )

    deseasonalized = try_divide(value.cast("double"), "usual")
    weight = when(deseasonalized.isNotNull(), col("weight"))
    recency = _decay_weight(RECENT_DAYS)
    weights = {"recent": weight * recency, "earlier": weight * (1 - recency)}
    trimmed_df = filled_df.withColumns(
        {
            period: _trimmed_weight(deseasonalized, weights[period], group_cols)
            for period in weights
        }
    )
    fitted_df = trimmed_df.groupBy(*group_cols).agg(
        *(
            _weighted_mean(deseasonalized, col(period)).alias(f"{period}_level")
            for period in weights
        ),
        *(
            _weighted_mean(age, weights[period]).alias(f"{period}_age")
            for period in weights
        ),
        least(
            try_divide(F.sum(weights["earlier"]), F.sum(weights["recent"])), lit(1.0)
        ).alias("evidence"),
        avg("usual").alias("usual"),
        map_from_entries(collect_set(struct(age % 7, "usual"))).alias("pattern"),
    )
    horizon = col("ahead")
    level = col("recent_level")
    level_age = col("recent_age")
    age_gap = greatest(col("earlier_age") - level_age, lit(RECENT_DAYS))
    trend = col("evidence") * (level - col("earlier_level")) / age_gap
    seasonality = coalesce(try_element_at("pattern", pmod(-horizon, lit(7))), "usual")
    forecast = greatest(
        F.round(seasonality * (level + trend * (horizon + level_age)), 6), lit(0.0)
    )
    return fitted_df.withColumn(
        "ahead", explode(sequence(lit(0), lit(days - 1)))
    ).select(
        *group_cols,
        date_add(lit(start), horizon).alias("day"),
        forecast.alias("forecast"),
    )


def forecast_cell_hours(
    hourly_df: DataFrame, group_cols: Sequence[str], start: date, days: int
) -> DataFrame:
    """Forecast ``count`` by cell, ``day`` and ``hour`` for every cell with data before ``start``.

    Most cells are too sparse to model individually, so the citywide daily total is forecast and disaggregated top-down
    to hours and cells. A cell deviates from the citywide hourly profile only as far as its own counts support.
    """
    history_df = hourly_df.filter(col("day") < start)
    hours_df = (
        forecast_days(
            history_df.groupBy(*group_cols, "day").agg(F.sum("count").alias("value")),
            group_cols,
            start,
            days,
        )
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .withColumn("slot", _time_slot())
        .join(
            history_df.groupBy(*group_cols, _time_slot().alias("slot")).agg(
                F.sum("count").alias("count")
            ),
            [*group_cols, "slot"],
            "left",
        )
    )
    share_of_day = coalesce(
        col("count") / F.sum("count").over(Window.partitionBy(*group_cols, "day")),
        lit(0.0),
    )
    citywide_df = hours_df.select(
        *group_cols,
        "slot",
        "day",
        "hour",
        (col("forecast") * share_of_day).alias("forecast"),
    )
    cell_hours_df = _estimate_cell_shares(history_df, group_cols).join(
        citywide_df, [*group_cols, "slot"]
    )
    return cell_hours_df.select(
        *group_cols,
        *CELL_COLUMNS,
        "day",
        "hour",
        (col("forecast") * col("share")).alias("forecast"),
    )


def hourly_demand(trips: DataFrame, start: date, days: int = 7) -> DataFrame:
    """Forecast pickups per cell and hour from ``start`` onwards, with the actual count in ``trips``."""
    keys = [
        *CELL_COLUMNS,
        col("pickup_date").alias("day"),
        col("pickup_hour").cast("int").alias("hour"),
    ]
    hourly_df = checkpoint(filter_valid_pickup_locations(trips).groupBy(*keys).count())
    actuals_df = hourly_df.filter(
        col("day").between(start, start + timedelta(days - 1))
    )
    joined_df = forecast_cell_hours(hourly_df, [], start, days).join(
        actuals_df, [*CELL_COLUMNS, "day", "hour"], "left"
    )
    return joined_df.select(
        *CELL_COLUMNS,
        hour_start(),
        coalesce("count", lit(0)).alias("trips"),
        "forecast",
    )


def daily_revenue(trips: DataFrame, start: date, days: int = 14) -> DataFrame:
    """Forecast revenue per payment type and day from ``start`` onwards, with the actual amount in ``revenue``."""
    # Wrap the payment type in a struct to make the join key null-safe.
    keys = struct("payment_type").alias("code"), col("pickup_date").alias("day")
    totals_df = (
        filter_valid_pickup_times(trips)
        .groupBy("payment_type", "pickup_date")
        .agg(revenue_cents().alias("value"))
    )
    daily_df = checkpoint(totals_df.select(*keys, "value"))
    return (
        forecast_days(daily_df, ["code"], start, days)
        .join(daily_df, ["code", "day"], "left")
        .select(
            "code.payment_type",
            col("day").alias("pickup_date"),
            coalesce(to_amount(col("value")), lit(0.0)).alias("revenue"),
            (rint("forecast") / 100).alias("forecast"),
        )
    )


def hour_start() -> Column:
    """Return the start timestamp of the hour given by the ``day`` and ``hour`` columns."""
    return from_micros(
        unix_date("day") * MICROS_PER_DAY + col("hour") * MICROS_PER_HOUR
    ).alias("hour_start")


def _build_weighted_calendar(history_df: DataFrame) -> DataFrame:
    """Return every ``age`` up to the oldest, with its ``weight`` and its weekday's ``usual`` total across all series."""
    age, observed_age = col("age"), col("known")
    totals_df = (
        history_df.groupBy(age.alias("known"))
        .agg(F.sum("value").cast("double").alias("total"))
        .fillna(0.0)
    )
    gaps_df = totals_df.withColumn(
        "gap",
        observed_age - lag(observed_age, 1, 0).over(Window.orderBy(observed_age)) - 1,
    )
    gap_weight = when(age == observed_age, 1.0).otherwise(7 / greatest("gap", lit(7)))
    days_df = gaps_df.withColumn(
        "age", explode(sequence(observed_age - col("gap"), observed_age))
    ).select(
        age,
        when(age == observed_age, col("total")).otherwise(0.0).alias("total"),
        (gap_weight * _decay_weight(SEASON_DAYS)).alias("weight"),
    )
    trimmed_weight = col("central")
    weekday_window = _full_partition_window(
        Window.partitionBy(age % 7).orderBy("total", age)
    )
    seasonality = F.sum(trimmed_weight * col("total")).over(weekday_window) / F.sum(
        trimmed_weight
    ).over(weekday_window)
    trimmed_df = days_df.withColumn(
        "central", _trimmed_weight(col("total"), col("weight"), [age % 7])
    )
    return trimmed_df.select(age, "weight", seasonality.alias("usual"))


def _decay_weight(half_weight_age: int) -> Column:
    return 1 / (1 + (col("age") / half_weight_age) ** 4)


def _trimmed_weight(
    value: Column, weight: Column, group_cols: Sequence[Column | str]
) -> Column:
    """Return the part of a day's ``weight`` between its group's 40th and 60th weighted percentiles of ``value``.

    The resulting trimmed mean acts as a smoothed median: it is robust to outliers such as storms and duplicate loads,
    yet every day still influences it.
    """
    window = Window.partitionBy(*group_cols).orderBy(value, "age")
    cumulative = F.sum(weight).over(window)
    total = F.sum(weight).over(_full_partition_window(window))
    overlap = least(cumulative, 0.6 * total) - greatest(
        cumulative - weight, 0.4 * total
    )
    return when(weight.isNotNull() & (overlap > 0), overlap)


def _weighted_mean(value: Column, weight: Column) -> Column:
    return try_divide(F.sum(weight * value), F.sum(weight))


def _full_partition_window(ordered_window: WindowSpec) -> WindowSpec:
    """Extend the window frame to the whole partition. The fixed ordering makes floating-point sums deterministic."""
    return ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _estimate_cell_shares(
    history_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Estimate each cell's ``share`` of each time slot.

    The prior is that a cell has the same share in every slot. A Gamma-Poisson model updates it with the cell's observed
    count, using the slot's overdispersion as the prior variance.
    """
    count, slot = col("count"), col("slot")
    cell_slots_df = (
        history_df.groupBy(*group_cols, *CELL_COLUMNS, _time_slot().alias("slot"))
        .agg(F.sum(count).alias("count"))
        .groupBy(*group_cols, *CELL_COLUMNS)
        .agg(
            F.sum(count).alias("count"),
            map_from_entries(collect_list(struct(slot, count))).alias("by_slot"),
        )
        .withColumn("slot", explode(sequence(lit(0), lit(47))))
        .select(
            *group_cols,
            *CELL_COLUMNS,
            slot,
            count,
            coalesce(try_element_at("by_slot", slot), lit(0)).alias("observed"),
        )
    )

    def sum_over_slot(value: Column) -> Column:
        return F.sum(value).over(
            _full_partition_window(
                Window.partitionBy(*group_cols, slot).orderBy(*CELL_COLUMNS)
            )
        )

    observed = col("observed")
    expected = col("expected")
    dispersion = col("spread")
    raw_dispersion = try_divide(
        sum_over_slot((observed - expected) ** 2 - observed), sum_over_slot(expected**2)
    )
    return (
        cell_slots_df.withColumn(
            "expected", count / sum_over_slot(count) * sum_over_slot(observed)
        )
        .withColumn("spread", greatest(raw_dispersion, lit(0.0)))
        .withColumn(
            "weight", count * (observed * dispersion + 1) / (expected * dispersion + 1)
        )
        .select(
            *group_cols,
            *CELL_COLUMNS,
            slot,
            (col("weight") / sum_over_slot(col("weight"))).alias("share"),
        )
    )


def _time_slot() -> Column:
    """Return the hour of the day, plus 24 on weekends."""
    return col("hour") + 24 * is_weekend(col("day")).cast("int")
