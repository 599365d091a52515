"""Streaming ingestion of trips."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, nanvl
from pyspark.sql.streaming import StreamingQuery

from fareline.filesystem import FileSystem, is_hidden
from fareline.operators import cleaning
from fareline.schema import FLOAT_COLUMNS, TRIP_COLUMNS, TRIP_DDL
from fareline.session import changed_settings
from fareline.sinks import datasets
from fareline.sinks.summary_table import SummaryTable
from fareline.sources.landing import Landing
from fareline.sources.text_files import read_files_balanced, stream_new_paths
from fareline.streaming import runner


@dataclass(frozen=True)
class IngestOutput:
    """A stream's ``trips`` and ``rejects`` datasets in ``folder``. ``origin`` is the DDL of their lineage columns.

    Both are partitioned by batch ID, so a replayed batch overwrites its previous output.
    """

    spark: SparkSession
    folder: str
    origin: str

    @classmethod
    def of_files(cls, spark: SparkSession, folder: str) -> "IngestOutput":
        """Return the output datasets of :func:`ingest_new_files`."""
        return cls(spark, folder, "file_name string")

    @classmethod
    def of_lines(cls, spark: SparkSession, folder: str) -> "IngestOutput":
        """Return the output datasets of :func:`clean_line_stream`."""
        return cls(spark, folder, "file_id bigint, line_no bigint")

    def write(
        self, lines_df: DataFrame, batch_id: int | str
    ) -> tuple[DataFrame, DataFrame]:
        """Write one batch and read back its valid records and rejected lines."""
        dfs_by_partition = {
            f"trips/batch_id={batch_id}": cleaning.clean_trips(lines_df),
            f"rejects/batch_id={batch_id}": cleaning.get_rejected_lines(lines_df),
        }
        return tuple(
            datasets.replace_datasets(
                lines_df.sparkSession, self.folder, dfs_by_partition
            ).values()
        )

    def trips(self) -> DataFrame:
        return self._read("trips", TRIP_DDL)

    def rejects(self) -> DataFrame:
        return self._read("rejects", cleaning.REJECT_COLUMNS)

    def _read(self, name: str, columns_ddl: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        schema = f"{self.origin}, {columns_ddl}"
        if not FileSystem(self.spark).exists(path):
            return self.spark.createDataFrame([], schema)
        return datasets.read_parquet(self.spark, path, schema).drop("batch_id")


def ingest_new_files(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    name_glob: str = "*.csv",
    max_files_per_batch: int = 10_000,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest the files in ``folder`` that are not yet recorded in ``checkpoint``. Files are identified by name."""
    runner.claim_output(spark, output, checkpoint)
    sink = IngestOutput.of_files(spark, output)

    def write_batch(paths_df: DataFrame, batch_id: int) -> None:
        sink.write(
            read_files_balanced(
                spark, sorted({row.path for row in paths_df.collect()})
            ),
            batch_id,
        )

    _ingest_hidden_files(folder, name_glob, sink)
    new_paths_df = stream_new_paths(spark, folder, name_glob, max_files_per_batch)
    query = runner.start(
        new_paths_df.writeStream.foreachBatch(write_batch), checkpoint, every
    )
    if every:
        runner.schedule_background_task(
            spark, query, every, lambda: _ingest_hidden_files(folder, name_glob, sink)
        )
    return query


def _ingest_hidden_files(folder: str, name_glob: str, sink: IngestOutput) -> None:
    """Ingest each hidden file as its own batch, because file streams skip names that start with ``_`` or ``.``."""
    fs = FileSystem(sink.spark)
    for file in fs.children(folder, "[._]*", name_glob):
        batch_id = f"hidden_{hashlib.sha256(file.name.encode()).hexdigest()}"
        marker_path = f"{sink.folder}/_ingested/{batch_id}"
        if (
            file.is_file
            and file.size
            and is_hidden(file.path)
            and not fs.exists(marker_path)
        ):
            sink.write(read_files_balanced(sink.spark, [file.path]), batch_id)
            fs.touch(marker_path)


def get_line_counts_table(spark: SparkSession, output: str) -> SummaryTable:
    """Return the table of valid and rejected row counts per file that :func:`clean_line_stream` keeps in ``output``."""
    return SummaryTable(
        spark, f"{output}/counters", "file_id bigint, good_rows bigint, bad_rows bigint"
    )


def clean_line_stream(
    landing: Landing, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Parse a stream of landed lines into valid records and rejects, and update :func:`get_line_counts_table`."""
    spark = landing.lines.sparkSession
    runner.claim_output(spark, output, checkpoint)
    sink = IngestOutput.of_lines(spark, output)
    counts_table = get_line_counts_table(spark, output)

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = sink.write(lines_df, batch_id)
        flagged_df = valid_df.select("file_id", lit(True).alias("good")).union(
            rejected_df.select("file_id", lit(False))
        )
        counts_df = flagged_df.groupBy("file_id").agg(
            count_if("good").alias("good_rows"),
            count_if(~col("good")).alias("bad_rows"),
        )
        counts_table.add(f"batch_{batch_id}", counts_df, ["file_id"])

    return runner.start(
        landing.data_lines().writeStream.foreachBatch(write_batch), checkpoint, every
    )


def drop_repeated_trips(
    trips: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate a stream of trips, appending the first occurrence of each to the Parquet dataset ``output``.

    A rerun may resend a trip at any time, so there is no watermark and state is never evicted. The state is kept on
    disk, spread evenly over the shuffle partitions, and a batch costs one lookup per trip regardless of history size.
    """
    runner.claim_output(trips.sparkSession, output, checkpoint)
    # The state store compares keys as bytes, so normalize -0.0 and NaN values first.
    normalized_floats = {
        name: nanvl(col(name) + 0.0, lit(math.nan)) for name in FLOAT_COLUMNS
    }
    normalized_df = trips.select(*TRIP_COLUMNS).withColumns(normalized_floats)
    deduplicated_df = normalized_df.mapInArrow(
        _deduplicate_locally, normalized_df.schema
    ).dropDuplicates()
    with changed_settings(trips.sparkSession, runner.LARGE_STATE_SETTINGS):
        return runner.start(
            deduplicated_df.writeStream.format("parquet").option("path", output),
            checkpoint,
            every,
        )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle.

    Streaming deduplication has no partial aggregation, so every copy of a trip would otherwise be shuffled to one task.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
