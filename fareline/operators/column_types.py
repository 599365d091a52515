"""Infer the schema of a trip table, and validate and cast later records against it.

Numeric columns keep their declared types. A string column becomes ``timestamp_ntz`` if it has at least one non-empty
value and all its non-empty values are valid timestamps. Inference scans every record rather than a sample.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_and, col, inline, lit, struct, when
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from fareline.functions.times import wall_clock


class MisfitError(ValueError):
    """Raised when records contain strings that cannot be parsed for a timestamp column of the target table."""


def describe_types(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``column_no`` and the inferred ``data_type`` of every column, in a single pass."""
    descriptions = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).cast("long").alias("column_no"),
            _detected_type(field).alias("data_type"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*descriptions).alias("columns")).select(inline("columns"))


def detect_schema(df: DataFrame) -> StructType:
    """Infer the schema for a new table holding ``df``."""
    string_cols = [field.name for field in df.schema if field.dataType == StringType()]
    if not string_cols:
        return df.schema
    is_timestamp = (
        df.agg(*(_contains_only_timestamps(name).alias(name) for name in string_cols))
        .first()
        .asDict()
    )
    return StructType(
        [
            StructField(
                field.name,
                TimestampNTZType() if is_timestamp.get(field.name) else field.dataType,
            )
            for field in df.schema
        ]
    )


def violates_schema(schema: StructType) -> Column:
    """Return whether a record has a non-empty, unparseable string in any timestamp column of ``schema``."""
    conditions = [
        (col(name) != "") & wall_clock(col(name)).isNull()
        for name in timestamp_columns(schema)
    ]
    return functools.reduce(operator.or_, conditions, lit(False))


def validate_records(df: DataFrame, schema: StructType) -> None:
    """Raise :class:`MisfitError` if :func:`conform_to_schema` would lose data."""
    if timestamp_columns(schema):
        invalid_count = df.filter(violates_schema(schema)).count()
        if invalid_count:
            raise MisfitError(
                f"{invalid_count} records do not fit the timestamp columns {timestamp_columns(schema)}"
            )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the string columns that ``schema`` declares as timestamps. Empty strings become null."""
    return df.withColumns(
        {name: wall_clock(col(name)) for name in timestamp_columns(schema)}
    )


def timestamp_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == TimestampNTZType()]


def _detected_type(field: StructField) -> Column:
    if field.dataType != StringType():
        return lit(field.dataType.simpleString())
    return when(_contains_only_timestamps(field.name), "timestamp_ntz").otherwise(
        "string"
    )


def _contains_only_timestamps(col_name: str) -> Column:
    """Return an aggregate that is true if all non-empty values are valid timestamps, and null if there are none."""
    value = col(col_name)
    return bool_and(when(value != "", wall_clock(value).isNotNull()))
