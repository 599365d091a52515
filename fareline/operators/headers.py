"""Header-based parsing for vendor files with reordered, missing or extra columns."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    lit,
    regexp_replace,
    size,
    transform,
    translate,
    trim,
)

from fareline.functions.csv_fields import split_fields
from fareline.operators import cleaning
from fareline.schema import TRIP_COLUMNS

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_INDEX_COLUMNS = [f"{name}_index" for name in TRIP_COLUMNS]


def parse_header_layouts(first_lines: DataFrame) -> DataFrame:
    """Parse each file's first ``line`` as a header and replace it with the file's column layout.

    ``header_width`` is the number of fields and ``unknown_fields`` the number that match no trip column. ``positions``
    holds, for each trip column, the 1-based position of the first matching field, or 0 if there is none. Matching
    ignores ASCII case and leading or trailing spaces.
    """
    header = regexp_replace(coalesce("line", lit("")), _BYTE_ORDER_MARK, "")
    lower_case = translate(header, string.ascii_uppercase, string.ascii_lowercase)
    names_df = first_lines.withColumn(
        "names", transform(split_fields(lower_case), lambda field: trim(field))
    )
    unknown_names = F.filter("names", lambda name: ~name.isin(*TRIP_COLUMNS))
    return names_df.withColumns(
        {
            "header_width": size("names").cast("long"),
            "unknown_fields": size(unknown_names).cast("long"),
            "positions": transform(
                _trip_column_names(), lambda name: array_position("names", name)
            ),
        }
    ).drop("line", "names")


def is_usable_layout() -> Column:
    """Return whether a layout contains at least one trip column."""
    return array_max("positions") > 0


def compare_with_expected_columns(layouts: DataFrame) -> DataFrame:
    """Report, per file, the trip columns missing from its header and those a positional load would misread."""
    positions = col("positions")
    comparison_df = layouts.select(
        "file_name",
        col("header_width").alias("n_fields"),
        F.filter(_trip_column_names(), lambda _, index: positions[index] == 0).alias(
            "missing"
        ),
        F.filter(
            _trip_column_names(), lambda _, index: ~positions[index].isin(0, index + 1)
        ).alias("misplaced"),
        "unknown_fields",
    )
    return comparison_df.withColumn(
        "layout_ok", size("missing") + size("misplaced") == 0
    )


def parse_records_by_header(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse each line with at least as many fields as its file's usable header. Missing columns are null."""
    split_df = cleaning.split_lines(_join_layouts(lines, layouts)).filter(
        col("n_fields") >= col("header_width")
    )
    records = cleaning.project_records(split_df, [col(name) for name in _INDEX_COLUMNS])
    return records.drop("header_width", *_INDEX_COLUMNS)


def get_rejects_by_header(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the lines with fewer fields than their file's usable header, adding ``n_fields`` and ``reason``."""
    rejected_df = cleaning.with_field_count(_join_layouts(lines, layouts)).filter(
        col("n_fields") < col("header_width")
    )
    return rejected_df.select(
        *lines.columns, "n_fields", lit(cleaning.TOO_FEW_FIELDS).alias("reason")
    )


def _join_layouts(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join lines to usable layouts, adding the field index of each trip column (-1 if the column is missing)."""
    indexes = [
        (col("positions")[i] - 1).cast("int").alias(name)
        for i, name in enumerate(_INDEX_COLUMNS)
    ]
    return lines.join(
        layouts.filter(is_usable_layout()).select("file_id", "header_width", *indexes),
        "file_id",
    )


def _trip_column_names() -> Column:
    return lit(list(TRIP_COLUMNS))
