"""Streaming aggregations that keep the dashboard chart tables up to date.

The state is one row per payment code or day, so no watermark is needed and late trips are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, datediff
from pyspark.sql.streaming import StreamingQuery

from fareline.operators.labels import with_payment_labels
from fareline.operators.trips import filter_valid_pickup_times
from fareline.reports.payments import totals_by_payment_type
from fareline.session import changed_settings
from fareline.sinks.summary_table import SummaryTable
from fareline.streaming import runner

# A trip is on time if it is loaded by the day after its pickup.
EXPECTED_LAG_DAYS = 1


def get_revenue_chart_table(spark: SparkSession, path: str) -> SummaryTable:
    return SummaryTable(
        spark,
        path,
        "payment_type bigint, payment_label string, revenue double, trips bigint",
    )


def track_revenue(
    trips: DataFrame,
    labels_df: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain running revenue and trip counts per payment method in :func:`get_revenue_chart_table`."""
    runner.claim_output(trips.sparkSession, path, checkpoint)
    chart_table = get_revenue_chart_table(trips.sparkSession, path)

    def write_batch(totals_df: DataFrame, batch_id: int) -> None:
        chart_table.replace(with_payment_labels(totals_df, labels_df))

    writer = (
        totals_by_payment_type(trips)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
    )
    with changed_settings(trips.sparkSession, runner.SMALL_STATE_SETTINGS):
        return runner.start(writer, checkpoint, every)


def get_daily_chart_table(spark: SparkSession, path: str) -> SummaryTable:
    return SummaryTable(
        spark, path, "pickup_date date, trips bigint, late_trips bigint"
    )


def track_daily_trips(
    trips: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily trip counts in :func:`get_daily_chart_table`. Late trips update the row for their pickup date."""
    runner.claim_output(trips.sparkSession, path, checkpoint)
    chart_table = get_daily_chart_table(trips.sparkSession, path)
    late_trips = count_if(
        datediff("load_date", "pickup_date") > EXPECTED_LAG_DAYS
    ).alias("late_trips")
    daily_df = (
        filter_valid_pickup_times(trips)
        .groupBy("pickup_date")
        .agg(count("*").alias("trips"), late_trips)
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        chart_table.upsert(updates_df, ["pickup_date"])

    with changed_settings(trips.sparkSession, runner.SMALL_STATE_SETTINGS):
        return runner.start(
            daily_df.writeStream.outputMode("update").foreachBatch(write_batch),
            checkpoint,
            every,
        )
