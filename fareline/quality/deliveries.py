"""Data quality checks for landing files, usable before or after a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnull,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fareline.functions.numbers import exact_sum, is_finite, to_float, to_integer
from fareline.functions.times import pickup_day
from fareline.operators import cleaning
from fareline.schema import FLOAT_COLUMNS, INTEGER_COLUMNS, TRIP_COLUMNS
from fareline.session import checkpoint
from fareline.sources.landing import Landing

# Low-cardinality columns with stable distributions, where a shifted column or a format change is easy to detect.
CODE_COLUMNS = ("passenger_count", "ratecodeid", "store_and_fwd_flag", "payment_type")


def count_coercion_losses(landing: Landing) -> DataFrame:
    """Count the fields that are empty, coerced to null, or NaN or infinite, per file and numeric column."""
    lines = landing.on_all_cores(landing.data_lines())
    valid_lines = cleaning.with_float_fields(
        cleaning.split_lines(lines).filter(cleaning.is_complete())
    )
    index, value = col("index"), col("value")
    int_indices, float_indices = (
        [TRIP_COLUMNS.index(name) for name in names]
        for names in (INTEGER_COLUMNS, FLOAT_COLUMNS)
    )
    raw_value = get("fields", index)
    parsed_value = when(index.isin(int_indices), to_integer(raw_value)).otherwise(
        to_float(get("float_fields", index))
    )
    parsed_fields = valid_lines.withColumn(
        "index", explode(lit(int_indices + float_indices))
    ).withColumn("value", parsed_value)
    counts = parsed_fields.groupBy("file_id", index).agg(
        count("*").alias("records"),
        count_if(raw_value == "").alias("empty_values"),
        count_if((raw_value != "") & value.isNull()).alias("lost_values"),
        count_if(~is_finite(value)).alias("non_finite"),
    )
    column_name = get(lit(list(TRIP_COLUMNS)), index).alias("column_name")
    return counts.join(landing.files, "file_id").select(
        "file_name", column_name, "records", "empty_values", "lost_values", "non_finite"
    )


def find_duplicate_files(landing: Landing) -> DataFrame:
    """For each file, find the earliest file with the same data lines in any order.

    A file's fingerprint is its line count plus the exact sums of two independent 64-bit line hashes. The sums are
    order-independent and aggregated map-side, so no lines are shuffled or sorted.
    """
    fingerprint_columns = ["data_lines", "first_sum", "second_sum"]
    files = (
        landing.data_lines()
        .groupBy("file_id")
        .agg(
            count("*").alias("data_lines"),
            exact_sum(xxhash64(lit(1), "line")).alias("first_sum"),
            exact_sum(xxhash64(lit(2), "line")).alias("second_sum"),
        )
        .join(landing.files, "file_id")
    )
    original_name = min_by("file_name", struct("arrived_at", "file_id")).alias(
        "original_name"
    )
    return files.join(
        files.groupBy(*fingerprint_columns).agg(original_name), fingerprint_columns
    ).select(
        "file_name",
        "data_lines",
        "original_name",
        (col("original_name") != col("file_name")).alias("is_copy"),
    )


def measure_code_drift(
    landing: Landing, history: DataFrame, columns: Sequence[str] = CODE_COLUMNS
) -> DataFrame:
    """Compute the total variation distance between each file's code distributions and the history's.

    0 means identical and 1 means disjoint. Only values present in a file are joined. All other values contribute their
    share of the history, computed as one minus the share of the joined values.
    """
    records = landing.records()
    file_counts = checkpoint(
        _value_counts(records, columns, "file_id").withColumnRenamed("count", "in_file")
    )
    history_counts = _value_counts(history, columns).withColumnRenamed(
        "count", "in_history"
    )
    file_totals = file_counts.groupBy("file_id").agg(
        expr(f"sum(in_file) div {len(columns)}").alias("records")
    )
    joined_counts = (
        file_counts.join(history_counts, ["column_name", "is_null", "value"], "left")
        .fillna(0, ["in_history"])
        .join(file_totals, "file_id")
        .withColumn("history_rows", history.agg(count("*")).scalar())
    )
    history_rows = col("history_rows")
    share_diff = F.abs(
        col("in_file") / col("records") - try_divide("in_history", history_rows)
    )
    history_only_share = try_divide(history_rows - F.sum("in_history"), history_rows)
    drift = joined_counts.groupBy(
        "file_id", "column_name", "records", "history_rows"
    ).agg(((F.sum(share_diff) + history_only_share) / 2).alias("drift"))
    capped_drift = when(col("drift") > 1, 1.0).otherwise(col("drift")).alias("drift")
    return drift.join(landing.files, "file_id").select(
        "file_name", "column_name", "records", capped_drift
    )


def reconcile(records: DataFrame, history: DataFrame) -> DataFrame:
    """Count the matched, landing-only and history-only rows per pickup date."""
    combined = records.select(*TRIP_COLUMNS, lit(True).alias("landed")).union(
        history.select(*TRIP_COLUMNS, lit(False))
    )
    record_counts = combined.groupBy(*TRIP_COLUMNS).agg(
        count_if("landed").alias("in_landing"),
        count_if(~col("landed")).alias("in_table"),
    )
    daily_counts = record_counts.groupBy(pickup_day().alias("pickup_date")).agg(
        F.sum("in_landing").alias("landing_rows"),
        F.sum("in_table").alias("table_rows"),
        F.sum(least("in_landing", "in_table")).alias("matched_rows"),
    )
    matched_rows = col("matched_rows")
    return daily_counts.withColumns(
        {
            "only_landing": col("landing_rows") - matched_rows,
            "only_table": col("table_rows") - matched_rows,
        }
    )


def _value_counts(
    records: DataFrame, columns: Sequence[str], *group_by: str
) -> DataFrame:
    """Count the occurrences of each value per column. ``is_null`` distinguishes nulls from empty strings."""
    as_strings = records.select(
        *group_by, *(col(name).cast("string") for name in columns)
    )
    unpivoted = as_strings.unpivot(
        list(group_by), list(columns), "column_name", "value"
    )
    value_keys = isnull("value").alias("is_null"), coalesce("value", lit("")).alias(
        "value"
    )
    return unpivoted.groupBy(*group_by, "column_name", *value_keys).count()
