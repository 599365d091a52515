"""Listing, marker file and rename helpers for any Hadoop-compatible file system (local, HDFS or an object store)."""

import re
from contextlib import closing
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class FileStatus(NamedTuple):
    """Metadata for a file or directory."""

    path: str
    size: int
    is_file: bool
    modified_ms: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def is_hidden(path: str) -> bool:
    """Return whether Spark's file sources skip this file or directory because of its name."""
    name = path.rsplit("/", 1)[-1]
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def input_files(df: DataFrame) -> list[str]:
    """Return the input file paths of ``df``, fetched in a single Py4J call rather than one per file."""
    uris = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        " ", df._jdf.inputFiles()
    )
    return [unquote(uri.replace(":///", ":/", 1)) for uri in uris.split(" ") if uri]


class FileSystem:
    """Hadoop FileSystem wrapper using the session's config and credentials. For metadata only, never trip data."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def glob(self, pattern: str) -> list[FileStatus]:
        """List the files and directories matching a Hadoop glob, sorted by path."""
        parent_glob, _, name_glob = pattern.rpartition("/")
        fs, hadoop_path = self._resolve(pattern)
        if (
            parent_glob
            and "*" in name_glob
            and name_glob.count("{") == name_glob.count("}")
        ):
            # Hadoop's globStatus fails if any name in the directory contains a colon, as timestamped names do.
            parents = [
                status
                for status in fs.globStatus(hadoop_path.getParent()) or ()
                if status.isDirectory()
            ]
            name_filter = self._hadoop.GlobFilter(name_glob)
            matches = [
                status
                for parent in parents
                for status in fs.listStatus(parent.getPath(), name_filter)
            ]
        else:
            matches = fs.globStatus(hadoop_path) or ()
        return sorted(map(_to_file_status, matches))

    def children(
        self, directory: str, prefilter_glob: str, name_glob: str
    ) -> list[FileStatus]:
        """List entries of ``directory`` matching both globs. Only ``prefilter_glob`` matches incur Py4J calls."""
        fs, hadoop_path = self._resolve(directory)
        name_filter = self._hadoop.GlobFilter(name_glob)
        candidates = fs.listStatus(hadoop_path, self._hadoop.GlobFilter(prefilter_glob))
        return sorted(
            _to_file_status(status)
            for status in candidates
            if name_filter.accept(status.getPath())
        )

    def status(self, path: str) -> FileStatus:
        fs, hadoop_path = self._resolve(path)
        return _to_file_status(fs.getFileStatus(hadoop_path))

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def touch(self, path: str) -> None:
        """Create an empty marker file, along with any missing parent directories."""
        self.write_text(path, "")

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._resolve(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, raising ``FileExistsError`` if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        fs, hadoop_path = self._resolve(source)
        if not fs.rename(hadoop_path, self._path_class(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Callers must only pass paths they created in the same run."""
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)


def _to_file_status(status) -> FileStatus:
    return FileStatus(
        status.getPath().toString(),
        status.getLen(),
        status.isFile(),
        status.getModificationTime(),
    )
