"""Landing zone trip files, represented as two tables: a file listing and the numbered lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fareline.operators.cleaning import clean_trips
from fareline.sources import tables


def is_trip_file() -> Column:
    """Return a predicate on ``file_name`` that selects the files to load."""
    return col("file_name").endswith(".csv")


@dataclass(frozen=True)
class Landing:
    """The ``files`` to load, and a batch or streaming DataFrame of ``lines`` that may also include other files."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Landing":
        """Read the landing tables in ``data_dir``, listing only ``*.csv`` files."""
        unfiltered = cls.read_all(spark, data_dir)
        return cls(unfiltered.files.filter(is_trip_file()), unfiltered.lines)

    @classmethod
    def read_all(cls, spark: SparkSession, data_dir: str) -> "Landing":
        """Read the landing tables in ``data_dir`` without filtering by file name."""
        return cls(
            tables.landing_files(spark, data_dir), tables.landing_lines(spark, data_dir)
        )

    def split_at(self, cutoff: str) -> tuple["Landing", "Landing"]:
        """Split into files that arrived before ``cutoff`` and files that arrived at or after it."""
        before_cutoff = col("arrived_at") < lit(cutoff).cast("timestamp_ntz")
        return Landing(self.files.filter(before_cutoff), self.lines), Landing(
            self.files.filter(~before_cutoff), self.lines
        )

    def data_lines(self, *file_columns: str) -> DataFrame:
        """Return all lines except each file's header, joined with ``file_columns`` from the listing.

        Spark broadcasts the listing if it is small enough, and otherwise splits skewed join partitions.
        """
        return self.lines.filter(col("line_no") > 1).join(
            self.files.select("file_id", *file_columns), "file_id"
        )

    def records(self, *file_columns: str) -> DataFrame:
        """Parse :meth:`data_lines` into cleaned trip records."""
        return clean_trips(self.on_all_cores(self.data_lines(*file_columns)))

    def on_all_cores(self, lines_df: DataFrame) -> DataFrame:
        """Repartition ``lines_df`` if its source table has so few splits that parsing would leave most cores idle."""
        parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
        too_few_splits = 2 * self.lines.rdd.getNumPartitions() < parallelism
        return (
            lines_df.repartition(parallelism, "file_id", "line_no")
            if too_few_splits
            else lines_df
        )

    def first_lines(self) -> DataFrame:
        """Return each file with its first ``line``, which is null for an empty file."""
        return self.files.join(
            self.lines.filter(col("line_no") == 1).drop("line_no"), "file_id", "left"
        )
