"""Document language identification using a byte-level bidirectional GRU."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    explode,
    floor,
    greatest,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from fareline.functions.literals import array_literal
from fareline.llm import gru
from fareline.llm.tasks import (
    map_text_batches,
    positions_within_runs,
    get_utf8_buffers,
    sanitized_text,
)
from fareline.session import broadcast_if_small

UNDETERMINED = "und"
WINDOW_BYTES = 64
MAX_WINDOWS = 20_000

# Windows per inference batch, sized so that the gate activations fit in one CPU core's cache.
_INFERENCE_BATCH_SIZE = 384


@dataclass(frozen=True)
class LanguageModel:
    """A GRU network and the ``languages`` that its label indices map to.

    Texts are split into consecutive windows of ``WINDOW_BYTES``, the size used in training. Each byte is classified
    from its left and right context within the window, so a text of any length becomes a batch of short sequences.
    """

    languages: tuple[str, ...]
    network: gru.ByteGru

    def byte_probabilities(self, text: str) -> np.ndarray:
        """Return language probabilities for each UTF-8 byte of ``text``, useful for inspecting mixed-language texts."""
        windows, _ = _split_into_windows(pa.array([text]))
        return gru.predict_label_probabilities(self.network, windows).transpose(
            2, 0, 1
        )[windows.T != gru.PADDING]

    def pooled_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the mean of ``byte_probabilities`` for each text, or zeros for an empty text."""
        windows, text_indices = _split_into_windows(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            np.add.at(
                sums,
                text_indices[batch],
                gru.predict_label_probabilities(self.network, windows[:, batch])
                .sum(axis=0)
                .T,
            )
        totals = sums.sum(axis=1, keepdims=True)
        return np.divide(sums, totals, out=sums, where=totals > 0)


def fit_language_model(
    labelled_docs: DataFrame,
    max_windows: int = MAX_WINDOWS,
    hidden_size: int = 12,
    updates: int = 300,
) -> LanguageModel:
    """Train a ``lang`` classifier on at most ``max_windows`` windows of ``text``, roughly balanced across languages.

    Windows are sampled at any offset; ``doc_id`` is only used to seed the sampling. Rows with a null language or no
    letters are ignored. If no rows remain, the model's only language is ``und``.
    """
    examples = _sample_windows(labelled_docs, max_windows).toArrow()
    if not examples.num_rows:
        return LanguageModel(
            (UNDETERMINED,), gru.init_network(1, 1, np.random.default_rng(0))
        )
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    windows, _ = _split_into_windows(examples["bytes"].combine_chunks())
    return LanguageModel(
        tuple(languages), gru.train(windows, labels, hidden_size, updates)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, its ``score``, and ``lang_scores``, a map of language to pooled probability.

    Predictions depend only on the full ``text``. A text that is null or has no letters gets ``und``, a score of 0 and
    a null map. Ties go to the first language in alphabetical order. No shuffle is needed, duplicate rows are
    preserved, and empty input produces empty output.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        pooled = model.pooled_probabilities(texts).round(6)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * pooled.shape[1], pooled.ravel()
        )

    languages = array_literal(model.languages, "string")
    pooled = map_text_batches(predict_batch, "array<double>")
    top_language = element_at(
        languages, array_position(pooled, array_max(pooled)).cast("int")
    )
    return docs.withColumns(
        {
            "lang_pred": when(_has_letter(), top_language).otherwise(UNDETERMINED),
            "score": when(_has_letter(), array_max(pooled)).otherwise(0.0),
            "lang_scores": when(_has_letter(), map_from_arrays(languages, pooled)),
        }
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_windows(labelled_docs: DataFrame, max_windows: int) -> DataFrame:
    """Sample windows stratified by language, splitting each quota across documents with hash-based rounding."""
    labelled_docs = labelled_docs.filter(isnotnull("lang")).select(
        "doc_id", "lang", "text"
    )
    lang_counts = broadcast_if_small(labelled_docs.groupBy("lang").count())
    quota = max_windows / max(lang_counts.count(), 1)
    jitter = pmod(xxhash64("doc_id", "text"), lit(1 << 52)) / (1 << 52)
    allocations = labelled_docs.join(lang_counts, "lang").withColumn(
        "draws", floor(quota / col("count") + jitter)
    )
    samples = allocations.filter((col("draws") > 0) & _has_letter()).select(
        "lang",
        sanitized_text().cast("binary").alias("bytes"),
        xxhash64("text", "doc_id").alias("seed"),
        explode(sequence(lit(1), "draws")).alias("draw"),
    )
    sample_hash = xxhash64("seed", "draw")
    start = (
        pmod(sample_hash, greatest(length("bytes") - WINDOW_BYTES + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    windows = samples.select(
        "lang",
        substring("bytes", start, WINDOW_BYTES).alias("bytes"),
        sample_hash.alias("luck"),
    )
    return windows.orderBy("luck", "lang").limit(max_windows)


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split ``texts`` into padded byte windows, and return them with the index of each window's source text."""
    data, offsets = get_utf8_buffers(texts)
    lengths = np.diff(offsets)
    n_windows = -(-lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    remaining_bytes = lengths[text_indices] - WINDOW_BYTES * positions_within_runs(
        n_windows
    )
    windows = np.full((len(text_indices), WINDOW_BYTES), gru.PADDING, np.int16)
    windows[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = data
    return windows.T, text_indices
