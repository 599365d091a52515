"""Pack documents into token ID matrices, with the segment boundaries needed for per-document attention masking.

Each input partition is tokenized and packed locally, in batches with a bounded token count. There is no shuffle, so
there is no key skew, and a retried task regenerates only its own matrices.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    get,
    inline,
    sort_array,
    struct,
    substring,
    transform,
)

from fareline.llm.tasks import (
    positions_within_runs,
    broadcast_model,
    iter_text_slices,
    get_utf8_buffers,
    sanitized_text,
)
from fareline.llm.tokenizer import ENCODE_SLICE_BYTES, Tokenizer

SEQUENCE_LENGTH = 2048
MATRIX_TOKENS = 1 << 22

PACKED_SCHEMA = (
    "matrix_id bigint, row_no int, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<bigint>, doc_nos array<int>, token_starts array<bigint>"
)


class CapacityTree:
    """Index of open rows by remaining capacity, backed by a range-maximum segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = {}

    def add(self, row: int, remaining: int) -> None:
        self._rows.setdefault(remaining, []).append(row)
        self._update(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit row for a positive ``size``. Return it with its remaining capacity, or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= size else 2 * node + 1
        remaining = node - self._leaves
        row = self._rows[remaining].pop()
        if not self._rows[remaining]:
            self._update(remaining, 0)
        return row, remaining

    def _update(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        self._largest[node] = value
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack segments and return the row and offset of each. Segments are placed longest first, ties in input order."""
    tree, n_rows = CapacityTree(capacity), 0
    rows, offsets = np.empty((2, len(sizes)), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for segment, size in zip(order.tolist(), sizes[order].tolist()):
        row, remaining = tree.take_tightest(size) or (n_rows, capacity)
        n_rows = max(n_rows, row + 1)
        rows[segment], offsets[segment] = row, capacity - remaining
        if remaining > size:
            tree.add(row, remaining - size)
    return rows, offsets


def pack_token_ids(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    matrix_tokens: int = MATRIX_TOKENS,
) -> DataFrame:
    """Tokenize ``docs`` and pack every token exactly once into matrices of about ``matrix_tokens`` tokens each.

    Each document is encoded as its token IDs followed by ``end_of_text``. It forms a single segment unless it exceeds
    ``sequence_length``, in which case it is split into full rows and a remainder. Each output row contains:

    - ``matrix_id``, ``row_no`` and ``n_tokens``, the token count excluding padding;
    - ``input_ids``, exactly ``sequence_length`` IDs of type ``tokenizer.dtype``, padded with ``end_of_text``;
    - ``position_ids``, of type ``position_dtype``, which restart at 0 for each segment and are 0 in the padding;
    - ``cu_seqlens``, the cumulative segment lengths, starting at 0;
    - per segment, the document ID (``doc_ids``), the document's index in the matrix (``doc_nos``) and the segment's
      token offset in the document (``token_starts``).

    Null or empty text is encoded as just ``end_of_text``. Each input row is a separate document, even if its ID is null
    or duplicated. Other columns are ignored, and empty input yields empty output. To mix sources, repartition ``docs``
    first.
    """
    if min(sequence_length, matrix_tokens) < 1:
        raise ValueError("The sequence length and the matrix size must be positive")
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        for matrix_id, group in enumerate(
            _iter_token_groups(batches, tokenizer_bc.value, matrix_tokens), first_id
        ):
            yield _build_matrix_batch(
                matrix_id, group, sequence_length, tokenizer_bc.value.end_of_text
            )

    return docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    ).mapInArrow(pack_partition, PACKED_SCHEMA)


def write_matrices(packed_df: DataFrame, path: str) -> None:
    """Write ``packed_df`` to the new directory ``path``. Each matrix is stored in one Parquet file, in row order."""
    packed_df.write.option("parquet.enable.dictionary", False).parquet(
        path, compression="zstd"
    )


def read_matrices(spark: SparkSession, path: str) -> DataFrame:
    """Read the matrices written by ``write_matrices``."""
    return spark.read.schema(PACKED_SCHEMA).parquet(path)


def decode_matrix(rows: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Return a zero-copy 2D view of one or more ``input_ids`` or ``position_ids`` values."""
    return get_utf8_buffers(rows)[0].view(dtype).reshape(len(rows), -1)


def position_dtype(sequence_length: int) -> np.dtype:
    return np.dtype("<u2" if sequence_length <= 1 << 16 else "<u4")


def unpack_documents(packed_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Reconstruct the ``doc_id`` and ``text`` of each packed document. Null text is returned as an empty string."""
    tokenizer_bc = broadcast_model(packed_df.sparkSession, tokenizer)
    itemsize = tokenizer.dtype.itemsize

    @arrow_udf("string")
    def decode(documents: pa.Array) -> pa.Array:
        ids = (
            np.frombuffer(b"".join(segments), tokenizer_bc.value.dtype)
            for segments in documents.to_pylist()
        )
        return pa.array(map(tokenizer_bc.value.decode, ids), pa.string())

    def extract_segment(doc_no, i):
        start = get("cu_seqlens", i)
        end = get("cu_seqlens", i + 1)
        ids = substring("input_ids", start * itemsize + 1, (end - start) * itemsize)
        segment = struct(get("token_starts", i).alias("start"), ids.alias("ids"))
        return struct(
            doc_no.alias("doc_no"),
            get("doc_ids", i).alias("doc_id"),
            segment.alias("piece"),
        )

    segments_df = packed_df.select(
        "matrix_id", inline(transform("doc_nos", extract_segment))
    )
    docs_df = segments_df.groupBy("matrix_id", "doc_no", "doc_id").agg(
        sort_array(collect_list("piece")).alias("pieces")
    )
    return docs_df.select("doc_id", decode(col("pieces.ids")).alias("text"))


class _TokenizedBatch(NamedTuple):
    """A batch of documents with their concatenated token IDs, including ``end_of_text``."""

    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def _iter_token_groups(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, group_tokens: int
) -> Iterator[_TokenizedBatch]:
    pending, n_tokens = [], 0
    for batch in batches:
        row_offset = 0
        for texts in iter_text_slices(
            batch["text"], min(ENCODE_SLICE_BYTES, group_tokens)
        ):
            ids, offsets = tokenizer.encode(texts)
            ids_with_eot = np.insert(ids, offsets[1:], tokenizer.end_of_text)
            # take() copies the document IDs; a slice would keep the entire text batch in memory.
            doc_ids = batch["doc_id"].take(
                np.arange(row_offset, row_offset + len(texts))
            )
            pending.append(_TokenizedBatch(doc_ids, ids_with_eot, np.diff(offsets) + 1))
            row_offset = row_offset + len(texts)
            n_tokens = n_tokens + len(ids_with_eot)
            if n_tokens >= group_tokens:
                yield _concat_tokenized(pending)
                pending, n_tokens = [], 0
    if pending:
        yield _concat_tokenized(pending)


def _concat_tokenized(batches: Sequence[_TokenizedBatch]) -> _TokenizedBatch:
    doc_ids, ids, lengths = zip(*batches)
    return _TokenizedBatch(
        pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths)
    )


def _build_matrix_batch(
    matrix_id: int, docs: _TokenizedBatch, seq_len: int, pad_token_id: int
) -> pa.RecordBatch:
    n_segments = -(-docs.lengths // seq_len)
    doc_nos = np.repeat(np.arange(len(n_segments), dtype=np.int32), n_segments)
    token_starts = positions_within_runs(n_segments) * seq_len
    sizes = np.minimum(docs.lengths[doc_nos] - token_starts, seq_len)
    rows, offsets = best_fit_decreasing(sizes, seq_len)

    n_rows = rows.max() + 1
    ids = np.full((n_rows, seq_len), pad_token_id, docs.ids.dtype)
    positions = np.zeros(ids.shape, position_dtype(seq_len))
    position_range = np.arange(seq_len, dtype=position_dtype(seq_len))
    for row, offset, size, end in zip(
        rows.tolist(), offsets.tolist(), sizes.tolist(), np.cumsum(sizes).tolist()
    ):
        ids[row, offset : offset + size] = docs.ids[end - size : end]
        positions[row, offset : offset + size] = position_range[:size]

    order = np.lexsort((offsets, rows))
    bounds = np.searchsorted(rows[order], np.arange(n_rows + 1))
    ends = (offsets + sizes)[order].astype(np.int32)
    return pa.record_batch(
        {
            "matrix_id": np.full(n_rows, matrix_id),
            "row_no": np.arange(n_rows, dtype=np.int32),
            "n_tokens": ends[bounds[1:] - 1],
            "input_ids": _to_binary_rows(ids),
            "position_ids": _to_binary_rows(positions),
            "cu_seqlens": pa.ListArray.from_arrays(
                bounds + np.arange(n_rows + 1), np.insert(ends, bounds[:-1], 0)
            ),
            "doc_ids": pa.ListArray.from_arrays(
                bounds, docs.doc_ids.take(doc_nos[order])
            ),
            "doc_nos": pa.ListArray.from_arrays(bounds, doc_nos[order]),
            "token_starts": pa.ListArray.from_arrays(bounds, token_starts[order]),
        }
    )


def _to_binary_rows(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.strides[0])
    return pa.FixedSizeBinaryArray.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix)]
    ).cast(pa.binary())
