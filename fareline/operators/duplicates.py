"""Deduplicate trips. Records are duplicates when all trip columns match; null equals null and NaN equals NaN."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fareline.functions.times import pickup_day
from fareline.schema import TRIP_COLUMNS
from fareline.session import broadcast_if_small


def distinct_trips(history_df: DataFrame) -> DataFrame:
    """Return one row per distinct trip, with its earliest ``load_date`` and its number of ``copies``."""
    return history_df.groupBy(*TRIP_COLUMNS).agg(
        F.min("load_date").alias("load_date"), count("*").alias("copies")
    )


def find_new_trips(incoming_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the distinct records in ``incoming_df`` that are not in ``history_df``, with their earliest ``load_date``.

    Only history for the pickup days in the incoming data is shuffled. A union and aggregation replaces an anti-join to
    avoid skew: partial aggregation collapses the copies of a heavily duplicated record before they reach a single task.
    """
    day = pickup_day()
    incoming_days_df = broadcast_if_small(
        incoming_df.select(day.alias("new_day")).distinct()
    )
    candidates_df = history_df.join(
        incoming_days_df, day.eqNullSafe(col("new_day")), "left_semi"
    )
    combined_df = incoming_df.withColumn("stored", lit(False)).unionByName(
        candidates_df.withColumn("stored", lit(True))
    )
    grouped_df = combined_df.groupBy(*TRIP_COLUMNS).agg(
        F.min("load_date").alias("load_date"), F.max("stored").alias("stored")
    )
    return grouped_df.filter(~col("stored")).drop("stored")
