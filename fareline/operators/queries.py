"""Queries that run the individual cleaning steps on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import cleaning, column_types
from fareline.operators.labels import with_payment_labels
from fareline.operators.recovery import recover_trips
from fareline.operators.trips import with_trip_times
from fareline.schema import (
    DROPOFF_TEXT_COLUMN,
    FLOAT_COLUMNS,
    INTEGER_COLUMNS,
    PICKUP_TEXT_COLUMN,
    TEXT_COLUMNS,
    TRIP_COLUMNS,
)
from fareline.sources import tables
from fareline.sources.landing import Landing


def csv_split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every landing line into CSV fields, including header lines."""
    split_df = cleaning.split_lines(tables.landing_lines(spark, data_dir))
    return split_df.select("file_id", "line_no", "n_fields", "fields")


def filter_short_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lines that have enough fields to be parsed as records, with their field count."""
    return cleaning.with_field_count(Landing.read(spark, data_dir).data_lines()).filter(
        cleaning.is_complete()
    )


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed trip record per complete data line, with its source file and line number."""
    return Landing.read(spark, data_dir).records()


def project_trip_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records as written to the sinks, with only the 19 trip columns."""
    return clean_trips(spark, data_dir).select(*TRIP_COLUMNS)


def coerce_int_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four integer columns of every record, with null for non-integer values."""
    return clean_trips(spark, data_dir).select("file_id", "line_no", *INTEGER_COLUMNS)


def coerce_float_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve distance, coordinate and money columns of every record, with null for non-numeric values."""
    return clean_trips(spark, data_dir).select("file_id", "line_no", *FLOAT_COLUMNS)


def keep_string_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three string columns of every record, without trimming or validation."""
    return clean_trips(spark, data_dir).select("file_id", "line_no", *TEXT_COLUMNS)


def row_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and rejected lines in a load."""
    return cleaning.count_valid_and_rejected(Landing.read(spark, data_dir).data_lines())


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover trips from lines rejected only for being semicolon-delimited or wrapped in quotes."""
    return recover_trips(
        cleaning.get_rejected_lines(Landing.read(spark, data_dir).data_lines())
    )


def parse_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup and dropoff times as strings and timestamps, plus the pickup date and hour."""
    return with_trip_times(
        tables.trip_records(spark, data_dir).select(
            PICKUP_TEXT_COLUMN, DROPOFF_TEXT_COLUMN
        )
    )


def label_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip with its payment method label."""
    return with_payment_labels(
        tables.trip_records(spark, data_dir), tables.payment_labels(spark, data_dir)
    )


def schema_autodetect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types for a new trip history table."""
    return column_types.describe_types(
        tables.trip_records(spark, data_dir).select(*TRIP_COLUMNS)
    )
