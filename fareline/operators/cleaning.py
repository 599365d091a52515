"""Parse raw lines into trip records.

A line is rejected only if it has too few fields. Malformed numbers become null without dropping the row, extra fields
are ignored, and strings are copied unchanged. Every transformation takes a batch or streaming DataFrame with a ``line``
column and never shuffles the raw lines.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, get, lit, size

from fareline.functions.csv_fields import count_fields, split_fields
from fareline.functions.numbers import sanitize_float_fields, to_float, to_integer
from fareline.operators.columns import isolate_codegen, with_pushdown_barrier
from fareline.schema import FLOAT_COLUMNS, INTEGER_COLUMNS, TRIP_COLUMNS

RECORD_WIDTH = len(TRIP_COLUMNS)
TOO_FEW_FIELDS = "too_few_fields"
REJECT_COLUMNS = "line string, n_fields bigint, reason string"


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Split each line, adding ``fields`` and ``n_fields``."""
    split_df = with_pushdown_barrier(lines_df, fields=split_fields(col("line")))
    return split_df.withColumn("n_fields", size("fields").cast("long"))


def with_field_count(lines_df: DataFrame) -> DataFrame:
    """Add only ``n_fields``, which is cheaper than splitting."""
    return with_pushdown_barrier(lines_df, n_fields=count_fields(col("line")))


def is_complete() -> Column:
    """Return whether a line has a field for every trip column. Requires ``n_fields``."""
    return col("n_fields") >= RECORD_WIDTH


def with_float_fields(split_df: DataFrame) -> DataFrame:
    """Add ``float_fields``, which :func:`convert_field` reads doubles from."""
    return split_df.withColumn(
        "float_fields", sanitize_float_fields(col("line"), col("fields"))
    )


def convert_field(name: str, index: Column | int) -> Column:
    """Parse the field at ``index`` as trip column ``name``, returning null if the index is out of range."""
    if name in FLOAT_COLUMNS:
        return isolate_codegen(to_float(get("float_fields", index))).alias(name)
    if name in INTEGER_COLUMNS:
        return isolate_codegen(to_integer(get("fields", index))).alias(name)
    return get("fields", index).alias(name)


# Cached because building the expressions takes about a thousand JVM calls, which a stream would repeat per micro-batch.
_convert_fixed_field = functools.cache(convert_field)


def project_records(split_df: DataFrame, indexes: Sequence[Column | int]) -> DataFrame:
    """Project split lines to the trip columns, reading each from the corresponding field position in ``indexes``."""
    trip_cols = [
        (_convert_fixed_field if isinstance(index, int) else convert_field)(name, index)
        for name, index in zip(TRIP_COLUMNS, indexes)
    ]
    return (
        with_float_fields(split_df)
        .select("*", *trip_cols)
        .drop("line", "fields", "float_fields", "n_fields")
    )


def clean_trips(lines_df: DataFrame, layout: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Parse each complete line into a record, using ``layout`` as the field order. Other columns are passed through."""
    return project_records(
        split_lines(lines_df).filter(is_complete()),
        [layout.index(name) for name in TRIP_COLUMNS],
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that :func:`clean_trips` drops, with ``n_fields`` and ``reason``."""
    return (
        with_field_count(lines_df)
        .filter(~is_complete())
        .withColumn("reason", lit(TOO_FEW_FIELDS))
    )


def count_valid_and_rejected(lines_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``good_rows`` and ``bad_rows``, overall or grouped by ``group_cols``."""
    counts = count_if(is_complete()).alias("good_rows"), count_if(~is_complete()).alias(
        "bad_rows"
    )
    return with_field_count(lines_df).groupBy(*group_cols).agg(*counts)
