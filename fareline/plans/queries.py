"""Entry points that run the write jobs on the tables in a data directory.

Each job writes to a new directory on shared storage and returns what it wrote. Jobs that modify a table work on a copy,
so the data directory is never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from fareline.functions.money import revenue
from fareline.operators import cleaning
from fareline.plans import batches, dashboard, history, intake
from fareline.schema import TRIP_COLUMNS
from fareline.session import make_unique_name, make_work_path
from fareline.sinks import datasets
from fareline.sinks.catalog_table import CatalogTable
from fareline.sources import tables
from fareline.sources.landing import Landing

# Files that arrived before this date form the first of two loads.
SECOND_LOAD_FROM = "2024-05-15"


def sink_parquet_snappy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned records as Snappy Parquet with the declared schema."""
    return datasets.write_parquet(
        _records(spark, data_dir), make_work_path(spark, "trips")
    )


def debug_record_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the cleaned records losslessly as JSON Lines."""
    return datasets.replace_json_lines(
        _records(spark, data_dir), make_work_path(spark, "debug"), "dump"
    )


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected line with its source and rejection reason."""
    rejects = cleaning.get_rejected_lines(Landing.read(spark, data_dir).data_lines())
    return datasets.write_parquet(rejects, make_work_path(spark, "rejects"))


def sink_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files into a new trip table."""
    table = _make_temp_table(spark)
    history.append_load(table, Landing.read(spark, data_dir))
    return table.read()


def sink_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing files to a trip history that is not yet registered in the session catalog."""
    table = _copy_history_table(spark, data_dir)
    history.append_load(table, Landing.read(spark, data_dir))
    return table.read()


def merge_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the landing trips that are not already in the trip history."""
    table = _copy_history_table(spark, data_dir)
    history.merge_load(
        table, Landing.read(spark, data_dir), make_work_path(spark, "merge")
    )
    return table.read()


def dedupe_rerun_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the trip history."""
    return history.deduplicate_history(
        tables.trip_records(spark, data_dir), make_work_path(spark, "repaired")
    )


def append_by_pickup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the history by pickup date, append the landing trips, and report row counts and revenue per date."""
    path = make_work_path(spark, "trips_by_day")
    # A DataFrame keeps the file listing from when it was created, so the second append does not affect `before`.
    before = history.append_by_day(tables.trip_records(spark, data_dir), path)
    after = history.append_by_day(_records(spark, data_dir), path)
    counts_before = before.groupBy(col("pickup_date").alias("old_date")).count()
    totals_after = after.groupBy("pickup_date").agg(
        count("*").alias("rows_after"), revenue().alias("revenue")
    )
    rows_before = coalesce("count", lit(0))
    return totals_after.join(
        counts_before, col("pickup_date").eqNullSafe(col("old_date")), "left"
    ).select(
        "pickup_date",
        rows_before.alias("rows_before"),
        (col("rows_after") - rows_before).alias("rows_added"),
        "rows_after",
        "revenue",
    )


def upsert_corrected_batches(
    spark: SparkSession, data_dir: str, second_load_from: str = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert the landing files in two loads, keeping only the latest delivery of each batch."""
    path = make_work_path(spark, "batches")
    for load in Landing.read(spark, data_dir).split_at(second_load_from):
        batches.upsert_batches(load, path)
    return batches.read_batches(spark, path)


def append_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from the history with an inferred schema, then append the compatible landing files."""
    table = _make_temp_table(spark)
    intake.create_typed_table(
        table, tables.trip_records(spark, data_dir).select(*TRIP_COLUMNS)
    )
    return intake.append_compatible_files(
        table, Landing.read(spark, data_dir), make_work_path(spark, "verdicts")
    )


def load_by_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files, mapping columns by header name rather than by position."""
    return intake.load_by_headers(
        Landing.read(spark, data_dir), make_work_path(spark, "by_header")
    ).trips


def file_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files, excluding those with too many rejected lines."""
    return intake.load_with_quality_gate(
        Landing.read(spark, data_dir), make_work_path(spark, "gate")
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three chart tables from the trip history."""
    trips = tables.trip_records(spark, data_dir)
    labels = tables.payment_labels(spark, data_dir)
    return dashboard.union_charts(
        dashboard.refresh_dashboard(trips, labels, make_work_path(spark, "dashboard"))
    )


def incremental_dashboard_update(
    spark: SparkSession, data_dir: str, second_load_from: str = SECOND_LOAD_FROM
) -> DataFrame:
    """Build the dashboard summary from the history, then merge in the landing files as two incremental loads."""
    summary = dashboard.get_summary_table(spark, make_work_path(spark, "summary"))
    dashboard.merge_load_into_summary(
        summary, "history", tables.trip_records(spark, data_dir)
    )
    for load_number, load in enumerate(
        Landing.read(spark, data_dir).split_at(second_load_from), start=1
    ):
        dashboard.merge_load_into_summary(
            summary, f"load_{load_number}", load.records()
        )
    return dashboard.with_revenue(summary.read())


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing.read(spark, data_dir).records().select(*TRIP_COLUMNS)


def _make_temp_table(spark: SparkSession) -> CatalogTable:
    return CatalogTable(
        spark, make_unique_name("trips"), make_work_path(spark, "table")
    )


def _copy_history_table(spark: SparkSession, data_dir: str) -> CatalogTable:
    table = _make_temp_table(spark)
    datasets.write_parquet(tables.trip_records(spark, data_dir), table.location)
    return table
