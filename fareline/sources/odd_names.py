"""Read files whose names Spark cannot handle: it silently skips a leading ``_`` or ``.``, and fails on a colon."""

import codecs
import io
import math
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from fareline.filesystem import FileStatus, FileSystem, is_hidden

SPECIAL_NAME_GLOB = "{[._]*,*:*,*._COPYING_}"
UNSPLITTABLE_EXTENSIONS = (".gz", ".deflate", ".zst", ".snappy", ".lz4")

SCAN_SCHEMA = "path string, split_start bigint, place bigint, file_name string, line string, n_bytes bigint, modified timestamp"

_BYTES_PER_BATCH = 1 << 22


def has_special_name(path: str) -> bool:
    return (
        is_hidden(path) or path.endswith("._COPYING_") or ":" in path.rsplit("/", 1)[-1]
    )


def scan_special_name_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines into :data:`SCAN_SCHEMA` with one task per split. A line belongs to the split in which it starts."""
    if not paths:
        return spark.createDataFrame([], SCAN_SCHEMA).limit(0)
    split_bytes, splits = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        [],
    )
    for file in map(FileSystem(spark).status, paths):
        if file.path.endswith((*UNSPLITTABLE_EXTENSIONS, ".bz2")):
            splits += [(file, 0, None)] if file.size else []
        else:
            splits += [
                (file, start, start + split_bytes)
                for start in range(0, file.size, split_bytes)
            ]

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, end in (
            splits[split_id]
            for batch in batches
            for split_id in batch["id"].to_pylist()
        ):
            row_offset = 0
            for lines in _read_split(file, start, end):
                if not start and not row_offset:
                    lines[0] = lines[0].removeprefix(codecs.BOM_UTF8)
                yield _to_record_batch(file, start, row_offset, lines)
                row_offset += len(lines)

    return spark.range(0, len(splits), 1, max(len(splits), 1)).mapInArrow(
        read_splits, SCAN_SCHEMA
    )


def _read_split(file: FileStatus, start: int, end: int | None) -> Iterator[list[bytes]]:
    """Yield batches of lines starting in byte range ``[start, end)``, or a whole compressed file if ``end`` is None."""
    fs, folder = pyarrow.fs.FileSystem.from_uri(
        file.path.removeprefix("file:").rsplit("/", 1)[0]
    )
    open_file = fs.open_input_stream if end is None else fs.open_input_file
    with io.BufferedReader(open_file(f"{folder}/{file.name}")) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline()
        remaining_bytes = math.inf if end is None else end - stream.tell()
        while remaining_bytes > 0 and (
            chunk := stream.read(min(remaining_bytes, _BYTES_PER_BATCH))
        ):
            aligned_chunk = (
                chunk if chunk.endswith(b"\n") else chunk + stream.readline()
            )
            remaining_bytes -= len(aligned_chunk)
            yield aligned_chunk.removesuffix(b"\n").split(b"\n")


def _to_record_batch(
    file: FileStatus, start: int, row_offset: int, lines: list[bytes]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "path": pa.repeat(quote(file.path), len(lines)),
            "split_start": pa.repeat(start, len(lines)),
            "place": pa.array(range(row_offset, row_offset + len(lines))),
            "file_name": pa.repeat(quote(file.name), len(lines)),
            "line": [line.decode(errors="replace") for line in lines],
            "n_bytes": pa.repeat(file.size, len(lines)),
            "modified": pa.repeat(
                pa.scalar(1000 * file.modified_ms, pa.timestamp("us", "UTC")),
                len(lines),
            ),
        }
    )
