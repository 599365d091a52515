"""Loads that validate each file before ingesting it."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, try_divide, when

from fareline.operators import cleaning, column_types, headers
from fareline.session import broadcast_if_small
from fareline.sinks.catalog_table import CatalogTable
from fareline.sinks.datasets import (
    Replacement,
    read_parquet,
    replace_parquet,
    replace_datasets,
)
from fareline.sources.landing import Landing

MAX_BAD_PERCENT = 5


class HeaderLoadResult(NamedTuple):
    """The outputs of :func:`load_by_headers`. Field names are also the dataset names."""

    trips: DataFrame
    rejects: DataFrame
    unusable_files: DataFrame


def load_by_headers(landing: Landing, output_dir: str) -> HeaderLoadResult:
    """Load files with any column order into one dataset, and report files whose header has no trip columns."""
    layouts = broadcast_if_small(headers.parse_header_layouts(landing.first_lines()))
    lines = landing.data_lines()
    unusable_files = layouts.filter(~headers.is_usable_layout()).select(
        "file_id", "file_name"
    )
    outputs = HeaderLoadResult(
        headers.parse_records_by_header(landing.on_all_cores(lines), layouts),
        headers.get_rejects_by_header(lines, layouts),
        unusable_files,
    )
    return HeaderLoadResult(
        **replace_datasets(lines.sparkSession, output_dir, outputs._asdict())
    )


def load_with_quality_gate(
    landing: Landing, output_dir: str, max_bad_percent: float = MAX_BAD_PERCENT
) -> DataFrame:
    """Load the files within the reject threshold, and return each file's check result and ``loaded_rows``.

    ``<output_dir>/verdicts`` records which files passed and which failed. The gate only checks field counts, so lines
    in failed files are never converted to typed records.
    """
    counts = cleaning.count_valid_and_rejected(landing.data_lines(), "file_id")
    bad_rows = col("bad_rows")
    total_rows = col("good_rows") + col("bad_rows")
    file_checks = _join_file_counts(landing, counts).withColumns(
        {
            "bad_share": try_divide(bad_rows, total_rows),
            "passed": (total_rows > 0)
            & (bad_rows * 100 <= total_rows * max_bad_percent),
        }
    )
    spark = file_checks.sparkSession
    with Replacement(spark, output_dir) as outputs:
        records = Landing(
            outputs.parquet(file_checks, "verdicts").filter("passed"), landing.lines
        ).records()
        outputs.parquet(records, "trips")
    check_results = read_parquet(spark, f"{output_dir}/verdicts", file_checks.schema)
    loaded_trips = read_parquet(spark, f"{output_dir}/trips", records.schema)
    loaded_counts = loaded_trips.groupBy("file_id").agg(count("*").alias("loaded_rows"))
    return (
        check_results.join(loaded_counts, "file_id", "left")
        .fillna(0, ["loaded_rows"])
        .drop("file_id")
    )


def create_typed_table(table: CatalogTable, records: DataFrame) -> None:
    """Create ``table`` from ``records`` with an inferred schema."""
    schema = column_types.detect_schema(records)
    if not table.create_if_missing(schema):
        raise FileExistsError(f"Table {table.name} exists already")
    table.append(column_types.conform_to_schema(records, schema))


def append_compatible_files(
    table: CatalogTable, landing: Landing, output_dir: str
) -> DataFrame:
    """Append the files with no schema violations, and write every file's check result to ``<output_dir>/verdicts``."""
    schema = table.read().schema
    counts = (
        landing.records()
        .groupBy("file_id")
        .agg(
            count("*").alias("records"),
            count_if(column_types.violates_schema(schema)).alias("misfits"),
        )
    )
    file_checks = _join_file_counts(landing, counts).withColumn(
        "accepted", col("misfits") == 0
    )
    check_results = replace_parquet(file_checks, output_dir, "verdicts")
    accepted = Landing(check_results.filter("accepted"), landing.lines)
    table.append(column_types.conform_to_schema(accepted.records(), schema))
    appended_rows = when(col("accepted"), col("records")).otherwise(0)
    return check_results.withColumn("appended_rows", appended_rows).drop("file_id")


def _join_file_counts(landing: Landing, counts: DataFrame) -> DataFrame:
    """Left join ``counts`` to the landing file names, filling missing counts with zero."""
    return (
        landing.files.select("file_id", "file_name")
        .join(counts, "file_id", "left")
        .fillna(0)
    )
