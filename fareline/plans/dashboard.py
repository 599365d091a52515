"""Build the data for the three dashboard charts: revenue by payment type, trips per day and pickups per hour.

All three are roll-ups of one summary by day, hour and payment type. The summary stores revenue in exact cents, so it
can be updated incrementally without rescanning earlier trips.
"""

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lpad

from fareline.functions.money import revenue_cents, to_amount
from fareline.operators.labels import with_payment_labels
from fareline.operators.trips import with_trip_times
from fareline.plans.load import TripLoad
from fareline.session import checkpoint
from fareline.sinks.datasets import replace_datasets
from fareline.sinks.summary_table import SummaryTable

SUMMARY_KEYS = ("pickup_date", "pickup_hour", "payment_type")
SUMMARY_SCHEMA = "pickup_date date, pickup_hour bigint, payment_type bigint, trips bigint, cents decimal(38,0)"


def summarize(trips: DataFrame) -> DataFrame:
    """Aggregate ``trips`` and revenue ``cents`` by day, hour and payment type. Invalid pickups get null day and hour."""
    grouped = with_trip_times(trips).groupBy(*SUMMARY_KEYS)
    return grouped.agg(count("*").alias("trips"), revenue_cents().alias("cents"))


def get_summary_table(spark: SparkSession, path: str) -> SummaryTable:
    return SummaryTable(spark, path, SUMMARY_SCHEMA)


def merge_load_into_summary(
    summary: SummaryTable, load_id: str, trips: DataFrame
) -> bool:
    """Merge one load's trips into the summary table. Return False if the load was already merged."""
    return summary.add(load_id, summarize(trips), SUMMARY_KEYS)


def with_revenue(totals: DataFrame) -> DataFrame:
    """Replace the ``cents`` column with a ``revenue`` amount."""
    return totals.withColumn("revenue", to_amount(col("cents"))).drop("cents")


def publish_charts(
    summary: DataFrame, labels: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Replace the chart datasets in ``output_dir`` once all are written, and return the published datasets."""
    dated_summary = summary.filter(col("pickup_date").isNotNull())
    charts = {
        "payment": with_payment_labels(_roll_up(summary, "payment_type"), labels),
        "day": _roll_up(dated_summary, "pickup_date"),
        "hour": _roll_up(dated_summary, "pickup_hour"),
    }
    return replace_datasets(
        summary.sparkSession,
        output_dir,
        {name: with_revenue(df) for name, df in charts.items()},
    )


def refresh_dashboard(
    trips: DataFrame, labels: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Rebuild all charts from a single scan of ``trips``."""
    return publish_charts(checkpoint(summarize(trips)), labels, output_dir)


def refresh_from_table(
    table_name: str, labels: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Rebuild all charts from a catalog table whose datetime columns are either strings or timestamps."""
    return refresh_dashboard(labels.sparkSession.table(table_name), labels, output_dir)


def load_and_refresh(
    load: TripLoad, labels: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Run a load, then rebuild the charts from its table."""
    load.run()
    return refresh_from_table(load.table_name, labels, output_dir)


def union_charts(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Union all charts under a common schema, with each chart's axis value as a string in ``bucket``."""
    null_label = lit(None).cast("string")

    def to_common_schema(chart_name: str, bucket: Column, label: Column) -> DataFrame:
        return charts[chart_name].select(
            lit(chart_name).alias("chart"),
            bucket.alias("bucket"),
            label.alias("payment_label"),
            "trips",
            "revenue",
        )

    chart_dfs = [
        to_common_schema(
            "payment", col("payment_type").cast("string"), col("payment_label")
        ),
        to_common_schema("day", col("pickup_date").cast("string"), null_label),
        to_common_schema(
            "hour", lpad(col("pickup_hour").cast("string"), 2, "0"), null_label
        ),
    ]
    return functools.reduce(DataFrame.union, chart_dfs)


def _roll_up(summary: DataFrame, *keys: str) -> DataFrame:
    return summary.groupBy(*keys).agg(
        F.sum("trips").alias("trips"), F.sum("cents").alias("cents")
    )
