"""Batched byte-level BPE tokenization using a published vocabulary in tiktoken's rank format."""

import base64
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from fareline.llm.tasks import map_text_batches, broadcast_model, get_utf8_buffers

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern used by the vocabularies: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ENCODE_SLICE_BYTES = 4 << 20
_MAX_WORD_BYTES = 1 << 14

# Regardless of context, SPLIT_PATTERN splits before a word with this prefix and on both sides of the sentinel.
_SAFE_BOUNDARY_PATTERN = r"^ [!-~\pL]"
_SENTINEL = " a's"


class Tokenizer:
    """Losslessly converts between text and little-endian token IDs. ``end_of_text`` is the highest rank plus one.

    ``path`` is the vocabulary file and defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory. The file
    is read on the driver and its contents are shipped to the executors.
    """

    def __init__(self, path: str | None = None):
        self._ranks = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_bytes()
        self.end_of_text = max(map(int, self._ranks.split()[1::2])) + 1
        self.dtype = np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of ``texts`` and their offsets (each text's start, then the final end).

        Texts are split into words at spaces that are also pre-tokenization boundaries, so BPE runs once per distinct
        word. BPE merging can take quadratic time, so words over 16,384 characters are encoded in chunks of that length.
        """
        data, offsets = get_utf8_buffers(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids_by_word = self._merge(words.dictionary.cast(pa.string())).take(
            words.indices
        )
        return (
            ids_by_word.values.to_numpy(),
            ids_by_word.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to text, skipping ``end_of_text`` tokens."""
        return self._encoding.decode(ids[ids != self.end_of_text].tolist())

    def __getstate__(self) -> dict:
        return {
            "_ranks": self._ranks,
            "end_of_text": self.end_of_text,
            "dtype": self.dtype,
        }

    @cached_property
    def _vocabulary(self) -> dict[bytes, int]:
        fields = self._ranks.split()
        return {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2])
        }

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._vocabulary,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount(
            list(self._vocabulary.values()), list(map(len, self._vocabulary))
        ).astype(np.int64)

    def _merge(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs by encoding all words as one string and splitting the result by byte offset."""
        sentinels = pc.if_else(
            pc.match_substring_regex(words, _SAFE_BOUNDARY_PATTERN), "", _SENTINEL
        )
        text, byte_offsets = get_utf8_buffers(
            pc.binary_join_element_wise(sentinels, words, "")
        )
        ids = self._encoding.encode_to_numpy(
            text.tobytes().decode(), disallowed_special=()
        ).astype(self.dtype)
        word_spans = np.column_stack(
            [byte_offsets[1:] - pc.binary_length(words).to_numpy(), byte_offsets[1:]]
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), np.append(0, word_spans), "right"
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids).take(
            np.arange(1, word_spans.size, 2)
        )


def with_token_counts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``n_tokens``, the full text's token count including ``end_of_text``. Null or empty text counts as 1."""
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(tokenizer_bc.value.encode(texts)[1]) + 1)

    return docs.withColumn(
        "n_tokens", map_text_batches(count_tokens, "bigint", ENCODE_SLICE_BYTES)
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, spaces known to start or end a whitespace run, and oversized word splits."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_visible = (data > 0x20) & (data < 0x7F)
    has_visible_neighbour = np.zeros(len(data), bool)
    has_visible_neighbour[1:] = is_visible[:-1]
    has_visible_neighbour[:-1] |= is_visible[1:] & ~is_boundary[1:-1]
    is_boundary[:-1] |= (data == 0x20) & has_visible_neighbour
    boundaries = np.flatnonzero(is_boundary)
    for i in np.flatnonzero(np.diff(boundaries) > _MAX_WORD_BYTES):
        char_offsets = boundaries[i] + np.flatnonzero(
            data[boundaries[i] : boundaries[i + 1]] & 0xC0 != 0x80
        )
        is_boundary[char_offsets[::_MAX_WORD_BYTES]] = True
    return np.flatnonzero(is_boundary)
