"""Audits of the trip history: mismatched totals, late arrivals, duplicates and refunds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, least

from fareline.functions.money import revenue, to_amount, to_cents
from fareline.functions.times import pickup_day
from fareline.operators.columns import with_pushdown_barrier
from fareline.operators.duplicates import distinct_trips
from fareline.schema import (
    DROPOFF_TEXT_COLUMN,
    FARE_COMPONENTS,
    PICKUP_TEXT_COLUMN,
    TRIP_COLUMNS,
)

# The key that matches a refund to the trip it cancels: every column except the amounts.
RIDE_COLUMNS = tuple(
    name for name in TRIP_COLUMNS if name not in (*FARE_COMPONENTS, "total_amount")
)


def find_mismatched_totals(trips: DataFrame) -> DataFrame:
    """Return trips whose total differs from the sum of the fare components, with the difference as ``gap_cents``.

    A trip is checked only if all seven values are valid amounts.
    """
    gap_cents = to_cents(col("total_amount")) - sum(
        to_cents(col(name)) for name in FARE_COMPONENTS
    )
    return (
        with_pushdown_barrier(trips, gap_cents=gap_cents)
        .filter(col("gap_cents") != 0)
        .select(
            "vendorid",
            PICKUP_TEXT_COLUMN,
            DROPOFF_TEXT_COLUMN,
            "payment_type",
            "total_amount",
            "gap_cents",
        )
    )


def compute_arrival_lags(history: DataFrame) -> DataFrame:
    """Count distinct trips by vendor and days from pickup to first load, with each vendor's cumulative share."""
    lag_days = datediff("load_date", pickup_day()).cast("long")
    lag_counts = (
        with_pushdown_barrier(distinct_trips(history), lag_days=lag_days)
        .filter(col("lag_days").isNotNull())
        .groupBy("vendorid", "lag_days")
        .agg(count("*").alias("trips"))
    )
    vendor_window = Window.partitionBy("vendorid")
    cumulative_trips = F.sum("trips").over(vendor_window.orderBy("lag_days"))
    return lag_counts.withColumn(
        "loaded_share", cumulative_trips / F.sum("trips").over(vendor_window)
    )


def measure_rerun_inflation(history: DataFrame) -> DataFrame:
    """Compare the dashboard's row count and revenue per pickup date with their deduplicated values."""
    cents_with_duplicates = F.sum(
        col("copies").cast("decimal(18,0)") * to_cents(col("total_amount"))
    )
    trips_by_date = distinct_trips(history).groupBy(pickup_day().alias("pickup_date"))
    return trips_by_date.agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("distinct_trips"),
        to_amount(cents_with_duplicates).alias("revenue"),
        revenue().alias("distinct_revenue"),
    )


def count_trips_net_of_refunds(trips: DataFrame) -> DataFrame:
    """Count trips per vendor and payment type, excluding refunds and the trips they cancel.

    Rows with the same ride key and absolute amount are interchangeable, so the number of matches is the smaller of the
    refund and non-refund counts. No self-join is needed.
    """
    cents = col("cents")
    ride_counts = (
        trips.withColumn("cents", to_cents(col("total_amount")))
        .groupBy(*RIDE_COLUMNS, F.abs(cents))
        .agg(count("*").alias("n_rows"), count_if(cents < 0).alias("refunds"))
    )
    row_count = col("n_rows")
    refund_count = col("refunds")
    totals = ride_counts.groupBy("vendorid", "payment_type").agg(
        F.sum(row_count).alias("n_rows"),
        F.sum(refund_count).alias("refunds"),
        F.sum(least(refund_count, row_count - refund_count)).alias("matched_refunds"),
    )
    return totals.withColumn(
        "net_trips", row_count - refund_count - col("matched_refunds")
    )
