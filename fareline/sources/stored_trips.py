"""Conform stored trips to the trip history schema, so that any job can run downstream of the load."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract

from fareline.filesystem import FileSystem
from fareline.schema import DROPOFF_TEXT_COLUMN, PICKUP_TEXT_COLUMN, TRIP_COLUMNS

# The load's output table is partitioned by run ID, and the ID of a daily run contains its date.
RUN_ID = "run_id"
DAILY_RUN_PREFIX = "daily_"


def to_history_schema(trips_df: DataFrame) -> DataFrame:
    """Conform a batch or streaming DataFrame of stored trips to the history schema.

    Pickup and dropoff timestamps are cast back to strings, with nulls becoming empty strings. If there is no
    ``load_date`` column, it is derived from the daily run ID, falling back to the file's modification date.
    """
    cols_to_cast = [
        name
        for name, dtype in trips_df.dtypes
        if name in (PICKUP_TEXT_COLUMN, DROPOFF_TEXT_COLUMN) and dtype != "string"
    ]
    string_casts = {
        name: coalesce(col(name).cast("string"), lit("")) for name in cols_to_cast
    }
    return trips_df.select(
        *TRIP_COLUMNS, _load_date(trips_df).alias("load_date")
    ).withColumns(string_casts)


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the Parquet dataset at ``path`` with an inferred schema, or return None if it has no files."""
    if not FileSystem(spark).exists(path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def _load_date(trips_df: DataFrame) -> Column:
    if "load_date" in trips_df.columns:
        return col("load_date")
    modified_date = col("_metadata.file_modification_time").cast("date")
    if RUN_ID not in trips_df.columns:
        return modified_date
    run_date = regexp_extract(
        col(RUN_ID).cast("string"), rf"^{DAILY_RUN_PREFIX}(\d{{4}}-\d\d-\d\d)$", 1
    )
    return coalesce(run_date.try_cast("date"), modified_date)
