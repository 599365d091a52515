"""Revenue breakdowns by payment type and fare component."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc_nulls_last,
    grouping_id,
    inline,
    lit,
    rank,
    struct,
    trunc,
    try_divide,
)

from fareline.functions.money import revenue, revenue_cents, to_amount, to_cents
from fareline.functions.numbers import exact_sum
from fareline.operators.labels import with_payment_labels
from fareline.operators.trips import filter_valid_pickup_times, with_trip_times
from fareline.schema import FARE_COMPONENTS

DASHBOARD_FILTERS = ("pickup_date", "pickup_hour", "vendorid", "payment_type")


def totals_by_payment_type(trips: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` and ``trips`` per payment type. Supports batch and streaming DataFrames."""
    return trips.groupBy("payment_type").agg(
        revenue().alias("revenue"), count("*").alias("trips")
    )


def revenue_by_payment_type(trips: DataFrame, labels: DataFrame) -> DataFrame:
    """Return :func:`totals_by_payment_type` with a label for each payment type."""
    labelled_df = with_payment_labels(totals_by_payment_type(trips), labels)
    return labelled_df.select("payment_type", "payment_label", "revenue", "trips")


def revenue_shares(trips: DataFrame) -> DataFrame:
    """Compute revenue, share of total revenue and revenue rank per payment type."""
    totals = trips.groupBy("payment_type").agg(revenue_cents().alias("cents"))
    return totals.select(
        "payment_type",
        to_amount(col("cents")).alias("revenue"),
        _revenue_share(Window.partitionBy()).alias("share"),
        rank()
        .over(Window.orderBy(desc_nulls_last("cents")))
        .cast("long")
        .alias("revenue_rank"),
    )


def payment_mix(trips: DataFrame, segment_col: str = "passenger_count") -> DataFrame:
    """Compute trip count, revenue and trip share per payment type within each value of ``segment_col``."""
    totals = trips.groupBy(col(segment_col).alias("segment"), "payment_type").agg(
        count("*").alias("trips"), revenue().alias("revenue")
    )
    return totals.withColumn(
        "trip_share", col("trips") / F.sum("trips").over(Window.partitionBy("segment"))
    )


def revenue_trend(trips: DataFrame) -> DataFrame:
    """Compute daily revenue, share of the day's revenue and running total per payment type."""
    daily_df = (
        filter_valid_pickup_times(trips)
        .groupBy("pickup_date", "payment_type")
        .agg(count("*").alias("trips"), revenue_cents().alias("cents"))
    )
    cumulative_cents = F.sum("cents").over(
        Window.partitionBy("payment_type").orderBy("pickup_date")
    )
    return daily_df.withColumns(
        {
            "revenue": to_amount(col("cents")),
            "day_share": _revenue_share(Window.partitionBy("pickup_date")),
            "revenue_to_date": to_amount(cumulative_cents),
        }
    ).drop("cents")


def build_filter_cube(trips: DataFrame) -> DataFrame:
    """Aggregate trips and revenue for all dashboard filter combinations. ``rolled_up`` is a bitmask of unused filters.

    The cube expands its input 16x, so it runs on totals pre-aggregated at the finest grain instead of on raw trips.
    """
    base_totals = (
        with_trip_times(trips)
        .groupBy(*DASHBOARD_FILTERS)
        .agg(count("*").alias("n"), revenue_cents().alias("cents"))
    )
    cube_df = base_totals.cube(*DASHBOARD_FILTERS).agg(
        grouping_id().cast("long").alias("rolled_up"),
        F.sum("n").alias("trips"),
        to_amount(F.sum("cents")).alias("revenue"),
    )
    return cube_df.select("rolled_up", *DASHBOARD_FILTERS, "trips", "revenue")


def fare_components(trips: DataFrame) -> DataFrame:
    """Aggregate revenue by month, vendor and payment type, unpivoted to one row per fare component."""
    keys = ["month_start", "vendorid", "payment_type"]
    cents_df = filter_valid_pickup_times(trips).withColumns(
        {
            "month_start": trunc("pickup_date", "month"),
            **{name: to_cents(col(name)) for name in FARE_COMPONENTS},
        }
    )
    components = [
        struct(
            lit(name).alias("component"),
            count(name).alias("n_values"),
            to_amount(exact_sum(col(name))).alias("amount"),
        )
        for name in FARE_COMPONENTS
    ]
    return (
        cents_df.groupBy(*keys)
        .agg(array(*components).alias("components"))
        .select(*keys, inline("components"))
    )


def _revenue_share(window: WindowSpec) -> Column:
    return try_divide(
        col("cents").cast("double"), F.sum("cents").over(window).cast("double")
    )
