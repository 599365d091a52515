"""Read raw trip files as lines.

Lines end at LF or CRLF, never at a lone CR, and blank lines are kept so that they can be counted. Compression is
inferred from the file extension. Uncompressed files are read in splits, regardless of size.

Spark's text source provides no line numbers, and its CSV source drops blank lines. Each split is therefore scanned as
its own partition, so that a row's offset in the partition equals the line's offset in the split.
"""

import functools
import math
import operator
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    replace,
    substring_index,
    timestamp_millis,
    url_decode,
    when,
)

from fareline.filesystem import FileSystem, escape_glob, input_files
from fareline.session import MAX_BROADCAST_ROWS, checkpoint
from fareline.sources.odd_names import (
    SPECIAL_NAME_GLOB,
    UNSPLITTABLE_EXTENSIONS,
    has_special_name,
    scan_special_name_files,
)
from fareline.sources.tables import UNLIMITED_FILE_AGE

# A line's position: its file path, the byte offset of its split, and its zero-based row offset within that split.
POSITION_COLUMNS = ("path", "split_start", "place")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# The lower 33 bits of monotonically_increasing_id() hold the row offset within the partition.
_ROW_OFFSET_MASK = (1 << 33) - 1


class NoRawFilesError(FileNotFoundError):
    """No file matches the input pattern of a load."""


class RawFiles:
    """A snapshot of a raw file listing, whose ``paths`` stay the same across reads."""

    def __init__(self, spark: SparkSession, text_df: DataFrame, paths: Sequence[str]):
        """``text_df`` must belong to a dedicated session, so that other jobs cannot affect its split planning."""
        self.paths = sorted(paths)
        self._spark, self._text = spark, text_df

        sql_conf = spark._jsparkSession.sessionState().conf()
        self._small_bytes = sql_conf.filesOpenCostInBytes()
        total_bytes = (
            int(text_df._jdf.logicalPlan().stats().sizeInBytes())
            + len(paths) * self._small_bytes
        )
        bytes_per_core = max(
            total_bytes // spark.sparkContext.defaultParallelism, self._small_bytes, 1
        )
        self._split_bytes = min(sql_conf.filesMaxPartitionBytes(), bytes_per_core)
        for key in ("maxPartitionBytes", "openCostInBytes"):
            text_df.sparkSession.conf.set(f"spark.sql.files.{key}", self._split_bytes)
        text_df.sparkSession.conf.unset("spark.sql.files.maxPartitionNum")

    @classmethod
    def matching(cls, spark: SparkSession, pattern: str) -> "RawFiles":
        """List the files matching a glob such as ``landing/*.csv``. Raises :class:`NoRawFilesError` if there are none.

        Spark lists the directories. Only files with names that it would skip are looked up individually.
        """
        fs = FileSystem(spark)
        parent, _, name_glob = fs.qualify(pattern).rpartition("/")
        folders = [entry.path for entry in fs.glob(parent) if not entry.is_file]
        # Recursive lookup disables partition discovery. Files in subdirectories are pruned by path depth.
        options = {
            "lineSep": "\n",
            "pathGlobFilter": name_glob,
            "recursiveFileLookup": True,
        }
        text_df = _clone_session(spark).read.text(
            [escape_glob(folder) for folder in folders], **options
        )
        depth = _path_depth(f"{parent}/")
        regular_paths = (
            path
            for path in input_files(text_df)
            if _path_depth(path) == depth and not has_special_name(path)
        )
        special_paths = (
            entry.path
            for folder in folders
            for entry in fs.children(folder, SPECIAL_NAME_GLOB, name_glob)
            if entry.is_file
        )
        paths = [*regular_paths, *special_paths]
        if not paths:
            raise NoRawFilesError(f"No file matches {pattern}")
        return cls(
            spark,
            text_df.filter(regexp_count("_metadata.file_path", lit("/+")) == depth),
            paths,
        )

    @classmethod
    def named(cls, spark: SparkSession, paths: Sequence[str]) -> "RawFiles":
        """Create a listing from explicit file ``paths``."""
        cloned_spark = _clone_session(spark)
        cloned_spark.conf.set(
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            spark.sparkContext.defaultParallelism,
        )
        regular_paths = [
            escape_glob(path) for path in paths if not has_special_name(path)
        ]
        return cls(spark, cloned_spark.read.text(regular_paths, lineSep="\n"), paths)

    def lines(self) -> DataFrame:
        """Return every ``line`` with its :data:`POSITION_COLUMNS` and ``file_name``, balanced for expensive work."""
        line = col("line")
        without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
            line
        )
        file_name = _percent_decode(col("file_name"))
        return self._scan(evenly=True).select(
            *POSITION_COLUMNS, file_name.alias("file_name"), without_cr.alias("line")
        )

    def data_lines(self) -> DataFrame:
        """Return :meth:`lines` without the first line of each file, regardless of its content."""
        return self.lines().filter(~_is_first_line())

    def numbered(self, lines_df: DataFrame) -> DataFrame:
        """Replace the position columns in a subset of :meth:`lines` with a one-based ``line_no``.

        Only files with multiple splits are rescanned, to count the lines preceding each split.
        """
        other_columns = lines_df.drop("file_name", *POSITION_COLUMNS).columns
        line_no = col("place") + 1
        multi_split_df = self._together(
            self._splits(
                (col("_metadata.file_size") > self._split_bytes) & ~_is_unsplittable()
            )
        )
        if n_splits := multi_split_df.rdd.getNumPartitions():
            preceding_count = F.sum("count").over(
                Window.partitionBy("path").orderBy("split_start")
            ) - col("count")
            offsets_df = (
                multi_split_df.groupBy("path", "split_start")
                .count()
                .withColumn("before", preceding_count)
                .drop("count")
            )
            join_strategy = "broadcast" if n_splits <= MAX_BROADCAST_ROWS else "merge"
            lines_df = lines_df.join(
                offsets_df.hint(join_strategy), ["path", "split_start"], "left"
            )
            line_no += coalesce("before", lit(0))
        return lines_df.select("file_name", line_no.alias("line_no"), *other_columns)

    def measure(self) -> DataFrame:
        """Return each file's ``file_name``, ``n_bytes``, ``n_lines``, ``modified`` time and ``crlf`` flag."""
        crlf = bool_or(_is_first_line() & col("line").endswith("\r")).alias("crlf")
        stats_df = (
            self._scan(evenly=False)
            .groupBy("path", "n_bytes", "modified")
            .agg(count("*").alias("n_lines"), crlf)
        )
        non_empty_df = checkpoint(
            stats_df.withColumn("path", _percent_decode(col("path")))
        )

        # Files without lines produce no rows in the scan, so look up their metadata separately.
        paths_df = self._spark.createDataFrame(
            pa.table({"path": pa.array(self.paths, pa.string())})
        )
        empty_paths = (
            paths_df.join(non_empty_df, "path", "left_anti")
            .toArrow()["path"]
            .to_pylist()
        )
        metadata = [
            (file.path, file.size, file.modified_ms)
            for file in map(FileSystem(self._spark).status, empty_paths)
        ]
        empty_files_df = self._spark.createDataFrame(
            metadata, "path string, n_bytes bigint, ms bigint"
        )
        all_files_df = non_empty_df.union(
            empty_files_df.select(
                "path", "n_bytes", timestamp_millis("ms"), lit(0), lit(False)
            )
        )
        file_name = substring_index("path", "/", -1).alias("file_name")
        return all_files_df.select(file_name, "n_bytes", "n_lines", "modified", "crlf")

    def _scan(self, evenly: bool) -> DataFrame:
        """Scan all files, coalescing small ones into shared tasks.

        An unsplittable file is decompressed by a single task, and then rebalanced if ``evenly`` is set.
        """
        is_splittable = ~_is_unsplittable()
        is_small = col("_metadata.file_size") <= self._small_bytes
        n_tasks = max(
            math.ceil(len(self.paths) * self._small_bytes / self._split_bytes), 1
        )
        dfs = [
            self._splits(is_splittable & is_small).coalesce(n_tasks),
            self._splits(is_splittable & ~is_small),
        ]
        if any(path.endswith(UNSPLITTABLE_EXTENSIONS) for path in self.paths):
            unsplittable_df = self._splits(~is_splittable)
            dfs.append(unsplittable_df.hint("rebalance") if evenly else unsplittable_df)
        return self._together(*dfs)

    def _splits(self, file_filter: Column) -> DataFrame:
        return self._text.filter(
            file_filter & ~col("_metadata.file_name").contains(":")
        ).select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK),
            "_metadata.file_name",
            "value",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )

    def _together(self, *dfs: DataFrame) -> DataFrame:
        """Union ``dfs`` with the lines of files that have special names.

        A union inherits the session of its first input, which here is the caller's session.
        """
        special_df = scan_special_name_files(
            self._spark, [path for path in self.paths if has_special_name(path)]
        )
        return functools.reduce(DataFrame.union, dfs, special_df)


def measure_raw_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``file_name``, ``n_bytes`` and ``n_lines`` for every matching file, including empty ones."""
    return (
        RawFiles.matching(spark, pattern)
        .measure()
        .select("file_name", "n_bytes", "n_lines")
    )


def read_data_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``file_name`` and ``line`` for every line of the matching files, excluding each file's header."""
    return RawFiles.matching(spark, pattern).data_lines().drop(*POSITION_COLUMNS)


def read_files_balanced(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Like :func:`read_data_lines`, but for explicit file ``paths``."""
    return RawFiles.named(spark, paths).data_lines().drop(*POSITION_COLUMNS)


def stream_new_paths(
    spark: SparkSession, folder: str, name_glob: str, max_files_per_batch: int
) -> DataFrame:
    """Stream the ``path`` of each non-hidden file in ``folder`` that matches ``name_glob``, regardless of its age.

    Only the listing is streamed. Consumers must deduplicate paths within a batch: if one file name contains a glob
    character, such as a bracket, Spark's file stream emits the other files in that batch twice.
    """
    root = FileSystem(spark).qualify(folder).rstrip("/")
    # Recursive lookup disables partition discovery. Files in subdirectories are filtered out below.
    files_df = spark.readStream.load(
        escape_glob(root),
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        pathGlobFilter=name_glob,
        recursiveFileLookup=True,
        maxFileAge=UNLIMITED_FILE_AGE,
        maxFilesPerTrigger=max_files_per_batch,
    )
    return files_df.select("path").filter(
        regexp_count("path", lit("/")) == root.count("/") + 1
    )


def _clone_session(spark: SparkSession) -> SparkSession:
    """Return a session with an independent copy of the configuration and credentials of ``spark``."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def _path_depth(path: str) -> int:
    return len(re.findall("/+", path))


def _is_first_line() -> Column:
    return (col("split_start") == 0) & (col("place") == 0)


def _is_unsplittable() -> Column:
    return functools.reduce(
        operator.or_, map(col("_metadata.file_name").endswith, UNSPLITTABLE_EXTENSIONS)
    )


def _percent_decode(uri: Column) -> Column:
    """Decode percent-encoded file metadata, preserving plus signs that ``url_decode`` would turn into spaces."""
    return when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)
