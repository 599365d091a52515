"""Joins that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from fareline.session import MAX_BROADCAST_ROWS, broadcast_if_small, checkpoint

ROWS_PER_SALT = 100_000

Columns = Sequence[Column | str]


def join_lookup_table(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_cols: Columns = (),
    counts: str | None = None,
) -> DataFrame:
    """Left join ``rows`` to a materialized lookup ``table`` that has narrow rows and is unique on ``key``.

    Triggers a count of the table. A small table is broadcast; a larger one is joined with :func:`salted_join`.
    """
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), key, "left")
    return salted_join(rows, table, key, salt_cols, counts)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_cols: Columns = (),
    counts: str | None = None,
) -> DataFrame:
    """Left join on a non-null ``key`` with a shuffle, salting hot keys to spread their rows across tasks.

    A key gets one salt per :data:`ROWS_PER_SALT` rows. Rows are assigned a salt by hashing ``salt_cols`` and their
    source partition ID, which separates even duplicate rows and is deterministic across task retries. The matching
    rows of ``table`` are replicated for each salt. Row counts per key are computed from ``rows``, unless ``counts``
    names a column of ``table`` that already holds them.
    """
    key_counts = (
        table.select(key, col(counts).alias("count"))
        if counts
        else rows.groupBy(key).count()
    )
    salt_counts = key_counts.select(
        key, ceil(col("count") / ROWS_PER_SALT).alias("salts")
    )
    hot_keys = broadcast_if_small(salt_counts.filter(col("salts") > 1))
    num_salts = coalesce("salts", lit(1))
    row_hash = xxhash64(spark_partition_id(), *salt_cols)
    salted_df = rows.join(hot_keys, key, "left").withColumn(
        "salt", pmod(row_hash, num_salts)
    )
    replicated_df = table.join(hot_keys, key, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts").hint("merge"), [key, "salt"], "left")
        .drop("salt")
    )


def with_group_aggregates(
    rows: DataFrame, key: str, salt_cols: Columns, **aggregates: Column
) -> DataFrame:
    """Add per-``key`` aggregates to ``rows``. The aggregates are null for single-row groups.

    This replaces a window partitioned by ``key``, which would send all rows of a key to one task. The number of groups
    grows with the input, so the aggregates are always joined back with :func:`salted_join`.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = checkpoint(
        rows.groupBy(key)
        .agg(count("*").alias("members"), *agg_exprs)
        .filter(col("members") > 1)
    )
    return salted_join(rows, groups, key, salt_cols, counts="members").drop("members")
