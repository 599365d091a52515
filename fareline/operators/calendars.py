"""Fill date gaps in daily aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    lead,
    sequence,
    sort_array,
    when,
)


def fill_missing_days(daily_df: DataFrame, date_col: str = "pickup_date") -> DataFrame:
    """Add a row of nulls for each missing day between the first and last date of a table with one row per day.

    The unpartitioned window is safe because the table size is bounded by the date range, not by the number of trips.
    """
    row_date = col(date_col)
    fill_until = coalesce(
        date_sub(lead(row_date).over(Window.orderBy(row_date)), 1), row_date
    )
    exploded_df = daily_df.withColumn("until", fill_until).withColumn(
        "calendar_day", explode(sequence(row_date, "until"))
    )
    value_cols = [
        when(col("calendar_day") == row_date, col(name)).alias(name)
        for name in daily_df.columns
        if name != date_col
    ]
    return exploded_df.select(col("calendar_day").alias(date_col), *value_cols)


def collect_distinct_days(df: DataFrame, date_col: str = "pickup_date") -> Column:
    """Return a scalar subquery with the sorted array of distinct dates. Its length is bounded by the date range."""
    return (
        df.select(date_col).distinct().agg(sort_array(collect_list(date_col))).scalar()
    )
