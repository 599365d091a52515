"""Deterministic sampling of records for manual inspection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from fareline.functions.identity import record_hash
from fareline.session import broadcast_if_small

_ROW_KEY = ["first_hash", "second_hash"]


def stratified_sample(
    df: DataFrame, group_by: Sequence[str], size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per group without replacement, and add each group's row count as ``group_rows``.

    Every row, including each duplicate, gets an exponentially distributed sample key (``wait``), and the lowest keys
    are selected. Keys are derived from row content, so the sample does not depend on file layout, partitioning or task
    retries. Only hashes are shuffled, each task emits just its ``size`` lowest keys per group, and the selected hashes
    are then joined back to the full rows.
    """
    hashed = df.withColumns(
        {name: record_hash(df.columns, 2 * seed + i) for i, name in enumerate(_ROW_KEY)}
    )
    hash_counts = hashed.groupBy(*group_by, *_ROW_KEY).agg(count("*").alias("copies"))
    candidates = _take_lowest_sample_keys(
        hash_counts.withColumn("wait", _interarrival_time(lit(1))), group_by, size
    )

    exploded = candidates.withColumn(
        "copy", explode(sequence(lit(1), least("copies", lit(size)).cast("int")))
    )
    sample_key = F.sum(_interarrival_time(col("copy"))).over(
        Window.partitionBy(*group_by, *_ROW_KEY).orderBy("copy")
    )
    selected = _take_lowest_sample_keys(
        exploded.withColumn("wait", sample_key), group_by, size
    )

    group_key = struct(*group_by).alias("group")
    group_sizes = (
        df.groupBy(*group_by)
        .agg(count("*").alias("group_rows"))
        .select(group_key, "group_rows")
    )
    sample_counts = (
        selected.groupBy(*group_by, *_ROW_KEY)
        .count()
        .select(group_key, *_ROW_KEY, "count")
        .join(group_sizes, "group")
    )
    sampled_rows = (
        hashed.join(broadcast_if_small(sample_counts), _ROW_KEY)
        .select(*df.columns, "group_rows", "count")
        .distinct()
    )
    return sampled_rows.withColumn("copy", explode(sequence(lit(1), "count"))).drop(
        "count", "copy"
    )


def _interarrival_time(copy_number: Column) -> Column:
    """Return the gap between the sample keys of a row's consecutive duplicates, in ascending key order.

    The minimum of n exponential variables has mean 1/n, the gap to the next has mean 1/(n - 1), and so on. A row with a
    billion duplicates therefore never has to be exploded beyond the sample size.
    """
    uniform = (shiftrightunsigned(xxhash64(*_ROW_KEY, copy_number), 11) + 1) / 2.0**53
    return -log(uniform) / (col("copies") - copy_number + 1)


def _take_lowest_sample_keys(
    df: DataFrame, group_by: Sequence[str], size: int
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*group_by).orderBy("wait", *_ROW_KEY)
    )
    return df.withColumn("place", row_number).filter(col("place") <= size).drop("place")
