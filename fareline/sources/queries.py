"""Source queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fareline.sources.landing import Landing


def skip_file_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of every ``*.csv`` file, excluding each file's header."""
    return Landing.read(spark, data_dir).data_lines()
