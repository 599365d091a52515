"""Sessionize activity by merging intervals separated by short gaps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def merge_sessions(
    sessions: DataFrame, group_cols: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge the sessions in each group that overlap or are at most ``max_gap`` apart.

    A session consists of ``first_pickup``, ``last_pickup`` and a ``trips`` count. The output has the same schema, so
    sessions can be merged incrementally and in any order.
    """
    window = Window.partitionBy(*group_cols).orderBy("first_pickup")
    merge_cutoff = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(max_gap)
    return (
        sessions.withColumn(
            "opening",
            when(
                merge_cutoff.isNull() | (col("first_pickup") > merge_cutoff),
                col("first_pickup"),
            ),
        )
        .withColumn("spell", F.max("opening").over(window))
        .groupBy(*group_cols, col("spell").alias("first_pickup"))
        .agg(F.max("last_pickup").alias("last_pickup"), F.sum("trips").alias("trips"))
    )
