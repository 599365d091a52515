"""Read and write datasets stored as directories of Snappy Parquet or JSON Lines files.

A caller-supplied path is never overwritten. A job that rebuilds its outputs replaces only its own datasets inside the
given directory, and fails if any of them contains unrelated files.
"""

import secrets
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from fareline.filesystem import FileSystem, escape_glob, is_hidden
from fareline.session import changed_settings, run_concurrently, make_unique_name

# Matches names that do not start with "part-", to avoid fetching a dataset's many data files just to exclude them.
_NON_PART_FILE_GLOB = "{[^p]*,p[^a]*,pa[^r]*,par[^t]*,part[^-]*,p,pa,par,part}"


class Replacement:
    """Context manager that stages new contents for datasets in ``folder`` and commits them only on a successful exit.

    Each dataset is written to a staging directory under ``_spare`` and then swapped with the live one by renaming. A
    failed or rejected write leaves every dataset unchanged, and a commit keeps the previous version in ``_spare``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = FileSystem(spark)
        self._folder = folder
        self._spares: dict[str, str] = {}

    def __enter__(self) -> "Replacement":
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        if exc_type is None:
            for path, staging_path in self._spares.items():
                self._swap(path, staging_path)

    def write(self, writer: DataFrameWriter, name: str) -> str:
        """Stage the dataset ``name`` and return its staging path."""
        path, staging_path = (
            _resolve_dataset_path(self._spark, self._folder, subdir)
            for subdir in (name, f"_spare/{name}")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").save(
            staging_path
        )
        self._spares[path] = staging_path
        return staging_path

    def parquet(
        self, rows: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Stage ``rows`` as Snappy Parquet and read them back for validation inside the ``with`` block."""
        return read_parquet(
            self._spark,
            self.write(_parquet_writer(rows, partition_by), name),
            rows.schema,
        )

    def _swap(self, path: str, staging_path: str) -> None:
        if self._files.exists(path):
            backup_path = make_unique_name(staging_path)
            self._files.rename(path, backup_path)
            try:
                self._files.rename(staging_path, path)
            finally:
                self._files.rename(
                    backup_path, staging_path if self._files.exists(path) else path
                )
            self._spark.catalog.refreshByPath(path)
        else:
            self._files.make_folder(path.rsplit("/", 1)[0])
            self._files.rename(staging_path, path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with an explicit schema, which also works for an empty dataset."""
    return spark.read.schema(schema).parquet(path)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet dataset to ``path`` and read it back."""
    _parquet_writer(rows, ()).save(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def replace_parquet(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the dataset ``name`` in ``folder`` with ``rows`` and read it back."""
    with Replacement(rows.sparkSession, folder) as replacement:
        replacement.write(_parquet_writer(rows, partition_by), name)
    return read_parquet(rows.sparkSession, f"{folder}/{name}", rows.schema)


def replace_datasets(
    spark: SparkSession, folder: str, dfs_by_name: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite several Parquet datasets concurrently and read them back. None is replaced until all are written."""
    with Replacement(spark, folder) as replacement:
        write_tasks = [
            partial(replacement.write, _parquet_writer(df, ()), name)
            for name, df in dfs_by_name.items()
        ]
        run_concurrently(spark, *write_tasks)
    return {
        name: read_parquet(spark, f"{folder}/{name}", df.schema)
        for name, df in dfs_by_name.items()
    }


def append_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append ``rows`` to a dataset without modifying its existing files."""
    with isolated_staging_dir(rows.sparkSession):
        _parquet_writer(rows, partition_by).mode("append").save(path)


def isolated_staging_dir(spark: SparkSession) -> AbstractContextManager[None]:
    """Isolate the uncommitted files of writes inside the ``with`` block from those of other jobs.

    By default, all jobs writing to a directory share one staging directory and commit everything in it, so retrying a
    killed job would duplicate the rows it had already written.
    """
    return changed_settings(
        spark, {"mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)}
    )


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _parquet_writer(rows, partition_by).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).save(path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists."""
    if FileSystem(spark).exists(path):
        raise FileExistsError(f"{path} exists already")


def publish_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Atomically create a Parquet dataset and read it back.

    The data is written to a hidden sibling of ``path`` and then renamed, so atomicity depends on the file system
    supporting atomic directory renames.
    """
    require_path_absent(rows.sparkSession, path)
    fs = FileSystem(rows.sparkSession)
    parent = fs.qualify(path).rsplit("/", 1)[0]
    staging_path = f"{parent}/{make_unique_name('_draft')}"
    _parquet_writer(rows, ()).save(staging_path)
    fs.rename(staging_path, path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def replace_json_lines(
    rows: DataFrame, folder: str, name: str, compression: str = "none"
) -> DataFrame:
    """Like :func:`replace_parquet`, but write JSON Lines with explicit null fields."""
    with Replacement(rows.sparkSession, folder) as replacement:
        replacement.write(
            rows.write.format("json").options(
                ignoreNullFields=False, compression=compression
            ),
            name,
        )
    return read_json_lines(rows.sparkSession, f"{folder}/{name}", rows.schema)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a JSON Lines dataset, failing on a malformed line instead of returning a row of nulls."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def _resolve_dataset_path(spark: SparkSession, folder: str, name: str) -> str:
    path = f"{folder}/{name}"
    fs = FileSystem(spark)
    conflicts = [entry for entry in fs.glob(escape_glob(path)) if entry.is_file]
    non_part_entries = fs.glob(f"{escape_glob(path)}/{_NON_PART_FILE_GLOB}")
    conflicts += [
        entry
        for entry in non_part_entries
        if "=" not in entry.name and not is_hidden(entry.path)
    ]
    if conflicts:
        raise FileExistsError(
            f"Will not replace {path}: {conflicts[0].path} is no part of a dataset"
        )
    return path


def _parquet_writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    if partition_by:
        # Rebalance to write a few large files per partition and to split skewed partitions across tasks.
        rows = rows.hint("rebalance", *partition_by)
    return (
        rows.write.format("parquet")
        .option("compression", "snappy")
        .partitionBy(*partition_by)
    )
