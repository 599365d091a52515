"""Upsert trips by batch, so the latest file for a batch replaces earlier ones.

The table is partitioned by batch, so a load overwrites only the batches for which it has a newer file. Each partition
also holds one marker row, with a null line number, that identifies its source file. The marker is overwritten together
with the records, and represents the batch when the latest file has no records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, sha2, struct

from fareline.filesystem import FileSystem
from fareline.schema import TRIP_COLUMNS, TRIP_DDL
from fareline.session import checkpoint
from fareline.sinks import datasets
from fareline.sources.landing import Landing

_STORED_SCHEMA = f"file_id bigint, line_no bigint, batch_key string, arrived_at timestamp_ntz, {TRIP_DDL}, batch string"


def upsert_batches(landing: Landing, path: str) -> None:
    """Upsert landing files into the table at ``path``. Loads are idempotent and may run in any order."""
    spark = landing.files.sparkSession
    FileSystem(spark).make_folder(path)
    batch_markers = datasets.read_parquet(spark, path, _STORED_SCHEMA).filter(
        col("line_no").isNull()
    )
    latest_files = checkpoint(_get_latest_batch_files(landing.files, batch_markers))
    records = Landing(latest_files, landing.lines).records(
        "batch_key", "arrived_at", "batch"
    )
    datasets.replace_partitions(
        records.unionByName(latest_files, allowMissingColumns=True), path, ["batch"]
    )


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read the records from the latest file of each batch."""
    stored_df = datasets.read_parquet(spark, path, _STORED_SCHEMA)
    return stored_df.filter(col("line_no").isNotNull()).select(
        "file_id", "line_no", "batch_key", *TRIP_COLUMNS
    )


def _get_latest_batch_files(files: DataFrame, batch_markers: DataFrame) -> DataFrame:
    """Return the latest file per batch, unless already stored. Ties on arrival time go to the highest file ID."""
    # A batch key may contain any text, so partitions are named by its hash. A file without a key is its own batch.
    batch = coalesce(
        sha2("batch_key", 256), concat(lit("file"), col("file_id").cast("string"))
    )
    incoming_df = files.withColumns({"batch": batch, "stored": lit(False)})
    existing_df = batch_markers.withColumn("stored", lit(True))
    order_cols = ("arrived_at", "file_id", "stored", "batch_key")
    candidates_df = incoming_df.select("batch", *order_cols).union(
        existing_df.select("batch", *order_cols)
    )
    latest_df = (
        candidates_df.groupBy("batch")
        .agg(F.max(struct(*order_cols)).alias("best"))
        .select("batch", "best.*")
    )
    return latest_df.filter(~col("stored")).drop("stored")
