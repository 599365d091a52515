"""Append to, merge into and deduplicate the trip history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareline.functions.times import dropoff_time, pickup_day, pickup_time
from fareline.operators import cleaning
from fareline.operators.duplicates import distinct_trips, find_new_trips
from fareline.schema import (
    DROPOFF_TEXT_COLUMN,
    HISTORY_SCHEMA,
    PICKUP_TEXT_COLUMN,
    TRIP_COLUMNS,
    TRIP_DDL,
)
from fareline.session import changed_settings
from fareline.sinks import datasets
from fareline.sinks.catalog_table import CatalogTable
from fareline.sources.landing import Landing
from fareline.sources.stored_trips import to_history_schema

# About a million stored trips. A task that aggregates many more runs out of memory and spills them all to disk.
REPAIR_SPLIT_BYTES = 32 << 20


def dated_records(landing: Landing) -> DataFrame:
    """Return the cleaned landing records, with each file's arrival date as ``load_date``."""
    records = landing.records("arrived_at")
    return records.select(
        *TRIP_COLUMNS, col("arrived_at").cast("date").alias("load_date")
    )


def append_load(table: CatalogTable, landing: Landing) -> None:
    """Append every record without deduplicating against the table."""
    table.create_if_missing(HISTORY_SCHEMA)
    table.append(dated_records(landing))


def merge_load(table: CatalogTable, landing: Landing, output_dir: str) -> None:
    """Append the distinct records not yet in the table, so redeliveries and reruns are idempotent.

    Rejected lines are written to ``<output_dir>/rejects``.
    """
    datasets.replace_parquet(
        cleaning.get_rejected_lines(landing.data_lines()), output_dir, "rejects"
    )
    table.create_if_missing(HISTORY_SCHEMA)
    table.append(find_new_trips(dated_records(landing), table.read()))


def deduplicate_history(history: DataFrame, path: str) -> DataFrame:
    """Publish the result of :func:`distinct_trips` as a new dataset that is visible only once fully written."""
    return datasets.publish_parquet(distinct_trips(to_history_schema(history)), path)


def deduplicate_table(
    source_name: str, target: CatalogTable, split_bytes: int = REPAIR_SPLIT_BYTES
) -> None:
    """Deduplicate the table ``source_name``, such as the load's output table, into the new table ``target``.

    Trips are compared on their stored values. Datetime columns are then converted to timestamps, or null if invalid.
    Each task aggregates at most about ``split_bytes`` of the table, both before and after the shuffle.
    """
    if target.attach():
        raise FileExistsError(f"The table {target.name} exists already")
    spark = target.spark
    split_bytes = min(
        split_bytes, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        source = to_history_schema(spark.table(source_name))
        typed = distinct_trips(source).withColumns(
            {PICKUP_TEXT_COLUMN: pickup_time(), DROPOFF_TEXT_COLUMN: dropoff_time()}
        )
        num_partitions = max(
            source.rdd.getNumPartitions(),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        with changed_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            datasets.publish_parquet(typed, target.location)
    target.attach()


def append_by_day(records: DataFrame, path: str) -> DataFrame:
    """Append records to a dataset partitioned by pickup date, and return the updated dataset.

    Late-arriving trips are written as new files in their pickup date's partition. Records without a valid pickup time
    go to the null partition.
    """
    datasets.append_parquet(
        records.select(*TRIP_COLUMNS, pickup_day().alias("pickup_date")),
        path,
        ["pickup_date"],
    )
    return read_by_day(records.sparkSession, path)


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read the dataset written by :func:`append_by_day`. Filtering on ``pickup_date`` enables partition pruning."""
    return datasets.read_parquet(spark, path, f"{TRIP_DDL}, pickup_date date")
