"""Readers for the tables in a data directory, each a Parquet file or directory named ``<table>.parquet``.

Schemas are explicit, so opening a table triggers no Spark job and a schema mismatch fails at read time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareline.schema import HISTORY_SCHEMA
from fareline.sources.stored_trips import (
    RUN_ID,
    to_history_schema,
    read_parquet_if_exists,
)

# Config key for a catalog table, such as the load's output table, to read instead of ``trip_records``.
TRIP_TABLE_SETTING = "spark.fareline.tripTable"

# By default, a file stream ignores files modified more than a week before the newest one.
UNLIMITED_FILE_AGE = "36500d"

LANDING_FILES_SCHEMA = "file_id bigint, file_name string, batch_key string, arrived_at timestamp_ntz, crlf boolean"
LANDING_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
PAYMENT_LABELS_SCHEMA = "payment_type bigint, payment_label string"
CITY_EVENTS_SCHEMA = (
    "event_id bigint, event_name string, event_kind string, starts_at timestamp_ntz, ends_at timestamp_ntz, "
    "longitude double, latitude double"
)
CITY_ZONES_SCHEMA = "zone_id bigint, zone_name string, outline array<struct<longitude: double, latitude: double>>"


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the append-only trip history, which has the trip columns and ``load_date``."""
    table_name = spark.conf.get(TRIP_TABLE_SETTING, None)
    return (
        to_history_schema(spark.table(table_name))
        if table_name
        else _read(spark, data_dir, "trip_records", HISTORY_SCHEMA)
    )


def stream_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trip history or the load's output table from ``folder`` as loads append Parquet files to it."""
    existing_df = read_parquet_if_exists(spark, folder)
    schema = HISTORY_SCHEMA if existing_df is None else existing_df.schema
    if RUN_ID in schema.names:
        # Keep run IDs as strings, even if the existing partition values are inferred as numbers or dates.
        schema = existing_df.withColumn(
            RUN_ID, existing_df[RUN_ID].cast("string")
        ).schema
    return to_history_schema(
        spark.readStream.schema(schema)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .parquet(folder)
    )


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file listing of the landing zone, where vendors deliver trip files."""
    return _read(spark, data_dir, "landing_files", LANDING_FILES_SCHEMA)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contents of the landed files, one row per line, numbered from 1 within each file."""
    return _read(spark, data_dir, "landing_lines", LANDING_LINES_SCHEMA)


def payment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps payment codes to labels."""
    return _read(spark, data_dir, "payment_labels", PAYMENT_LABELS_SCHEMA)


def city_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the calendar of special events. Citywide events have no venue."""
    return _read(spark, data_dir, "city_events", CITY_EVENTS_SCHEMA)


def city_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the planning zones and their boundary polygons."""
    return _read(spark, data_dir, "city_zones", CITY_ZONES_SCHEMA)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
