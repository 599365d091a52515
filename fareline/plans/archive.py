"""Archive a folder of raw files as two tables, so downstream jobs can trace each record to its source file and line."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, nullif, regexp_extract, xxhash64

from fareline.filesystem import escape_glob
from fareline.sinks.datasets import Replacement
from fareline.sources.landing import Landing
from fareline.sources.text_files import RawFiles

# The batch key is the file name up to the first dot, or up to a copy suffix such as " (1)".
BATCH_KEY_PATTERN = r"^(.*?)(?: \(\d+\))?(?:\.|$)"


def archive_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    batch_key_pattern: str = BATCH_KEY_PATTERN,
) -> Landing:
    """Write the ``landing_files`` and ``landing_lines`` tables to ``output_dir`` from every file in ``input_dir``.

    All files are included regardless of name, even empty ones, and compressed files are decompressed. Lines are
    numbered consecutively from 1. A file's ID is a hash of its name, so it is stable across runs. Its arrival time is
    its modification time, and its batch key is the first capture group of ``batch_key_pattern``.
    """
    raw_files = RawFiles.matching(spark, f"{escape_glob(input_dir)}/*")
    files = raw_files.measure().select(
        _file_id(),
        "file_name",
        nullif(regexp_extract("file_name", batch_key_pattern, 1), lit("")).alias(
            "batch_key"
        ),
        col("modified").cast("timestamp_ntz").alias("arrived_at"),
        "crlf",
    )
    with Replacement(spark, output_dir) as replacement:
        replacement.parquet(files, "landing_files.parquet")
        replacement.parquet(
            raw_files.numbered(raw_files.lines()).select(_file_id(), "line_no", "line"),
            "landing_lines.parquet",
        )
    return Landing.read_all(spark, output_dir)


def _file_id() -> Column:
    return xxhash64("file_name").alias("file_id")
