"""Helpers that control how Spark optimizes and compiles expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, greatest, inline, struct


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, for use in a downstream filter or join.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a parsed value would be parsed
    again for every reference. A single-row generator prevents this without leaving whole-stage codegen, and filters on
    other columns are still pushed down to the scan.
    """
    struct_col = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(struct_col)))


def isolate_codegen(value: Column) -> Column:
    """Make Spark generate a separate method for ``value`` by referencing it twice in the projection.

    Otherwise, many conversions in one projection become a single huge method, which the JVM takes seconds to compile
    and recompiles whenever a malformed value takes a branch for the first time.
    """
    return greatest(value, value)
