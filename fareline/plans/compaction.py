"""Compact the small files produced by daily appends into large files partitioned by pickup month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_set,
    count,
    flatten,
    pmod,
    size,
    sort_array,
    struct,
    trunc,
    xxhash64,
)

from fareline.functions.money import revenue_cents, to_amount
from fareline.functions.times import pickup_day
from fareline.schema import HISTORY_SCHEMA
from fareline.session import broadcast_if_small, changed_settings
from fareline.sinks.datasets import Replacement, read_parquet
from fareline.sources.stored_trips import read_parquet_if_exists

ROWS_PER_FILE = 2_000_000

# Spark sorts a task's rows in memory before writing, unless the task may open more writers than it has output partitions.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 2}


def compact_by_month(
    spark: SparkSession,
    folder: str,
    table_name: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Rewrite the trip history ``table_name`` in ``folder``, partitioned by ``month_start``.

    Rows without a valid pickup time go to the null partition. Each month is hash-partitioned into as many buckets as it
    needs, so a large month is written in parallel, and no file exceeds twice ``rows_per_file``. Each bucket is streamed
    to storage by its own task. The old files stay in place until the new ones are complete. Nothing may append to the
    history during compaction.
    """
    stored_df = read_parquet_if_exists(spark, f"{folder}/{table_name}")
    history = (
        read_parquet(spark, f"{folder}/{table_name}", HISTORY_SCHEMA)
        if stored_df is None
        else stored_df.drop("month_start")
    )
    if "load_date" not in history.columns:
        raise ValueError(
            "Only a history with load dates can be compacted; the load's table stays partitioned by run"
        )
    # Wrap the month in a struct to make the join null-safe.
    with_month_df = history.withColumn(
        "month", struct(trunc(pickup_day(), "month").alias("month_start"))
    )
    file_counts = with_month_df.groupBy("month").agg(
        ceil(count("*") / rows_per_file).alias("files")
    )
    file_offset = F.sum("files").over(Window.orderBy("month")) - col("files")
    file_counts = broadcast_if_small(
        file_counts.withColumn("files_before", file_offset)
    )
    bucket_id = pmod(xxhash64(*history.columns), col("files"))
    num_partitions = file_counts.agg(F.sum("files")).first()[0] or 1
    partitioned_df = with_month_df.join(file_counts, "month").repartitionById(
        num_partitions, (col("files_before") + bucket_id).cast("int")
    )
    partitioned_df = partitioned_df.select(*history.columns, "month.month_start")
    with changed_settings(spark, _UNSORTED_WRITE_SETTINGS), Replacement(
        spark, folder
    ) as replacement:
        writer = partitioned_df.write.option(
            "maxRecordsPerFile", 2 * rows_per_file
        ).partitionBy("month_start")
        replacement.write(
            writer.format("parquet").option("compression", "snappy"), table_name
        )
    return read_parquet(spark, f"{folder}/{table_name}", partitioned_df.schema)


def describe_layout(compacted_df: DataFrame) -> DataFrame:
    """Return each month's row count, distinct load date count, revenue, file count and maximum rows per file."""
    file_stats = compacted_df.groupBy("month_start", "_metadata.file_path").agg(
        count("*").alias("n_rows"),
        collect_set("load_date").alias("dates"),
        revenue_cents().alias("cents"),
    )
    return file_stats.groupBy("month_start").agg(
        F.sum("n_rows").alias("n_rows"),
        size(array_distinct(flatten(collect_set(sort_array("dates")))))
        .cast("long")
        .alias("load_dates"),
        to_amount(F.sum("cents")).alias("revenue"),
        count("*").alias("files"),
        F.max("n_rows").alias("largest_file_rows"),
    )
