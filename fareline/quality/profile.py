"""Column profiling: missing values, distinct counts and value ranges."""

import functools
import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    length,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import NumericType, StringType

from fareline.functions.numbers import is_finite

_COUNT_COLUMNS = [
    "n_rows",
    "null_values",
    "empty_values",
    "non_finite",
    "distinct_values",
]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per column.

    Columns of the same type are unpivoted together and aggregated to value counts, from which every statistic is
    derived. Each column is read once, and heavily skewed values are pre-aggregated before the shuffle.
    """
    columns_by_type = itertools.groupby(
        sorted(df.dtypes, key=lambda column: column[1]), key=lambda column: column[1]
    )
    profiles = [
        _profile_same_type_columns(df, [name for name, _ in columns])
        for _, columns in columns_by_type
    ]
    names_df = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    return names_df.join(
        functools.reduce(DataFrame.union, profiles), "column_name", "left"
    ).fillna(0, _COUNT_COLUMNS)


def _profile_same_type_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    data_type = df.schema[columns[0]].dataType
    value, row_count = col("value"), col("count")
    numeric_value = (value if isinstance(data_type, NumericType) else lit(None)).cast(
        "double"
    )
    string_value = (value if isinstance(data_type, StringType) else lit(None)).cast(
        "string"
    )
    finite_value = when(is_finite(numeric_value), numeric_value)
    unpivoted = df.select(posexplode(array(*columns)).alias("position", "value"))
    statistics = (
        unpivoted.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(when(value.isNull(), row_count)).alias("null_values"),
            F.sum(when(string_value == "", row_count)).alias("empty_values"),
            F.sum(when(~is_finite(numeric_value), row_count)).alias("non_finite"),
            count(value).alias("distinct_values"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.max(length(string_value)).cast("long").alias("max_length"),
        )
    )
    return statistics.withColumn("column_name", get(lit(columns), "position")).drop(
        "position"
    )
