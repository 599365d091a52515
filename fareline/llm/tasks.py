"""Helpers for Python UDFs: size-bounded text batches and broadcast models that are loaded once per worker."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

SLICE_BYTES = 1 << 20


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def map_text_batches(
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` to slices of ``sanitized_text`` in an Arrow UDF. No other column is sent to Python."""

    @arrow_udf(result_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(text_slice)
                for text_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    return apply_to_slices(sanitized_text())


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most ``slice_bytes`` plus the size of its first text."""
    _, offsets = get_utf8_buffers(texts)
    split_indices = np.flatnonzero(np.diff(offsets[1:] // slice_bytes)) + 1
    return (
        texts[start:end] for start, end in pairwise([0, *split_indices, len(texts)])
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, and their start offsets plus the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, e.g. ``[0, 1, 0, 1, 2]`` for ``lengths`` of ``[2, 3]``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that serialises a model with cloudpickle and unpickles as the model itself."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
