"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labellers vote on every document. A label model weights their votes, and its posteriors are used to train a
linear scorer on hashed features, which also covers documents on which the heuristics abstain or disagree.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fareline.llm.optimise import minimise, sigmoid
from fareline.llm.tasks import map_text_batches
from fareline.llm.weak_labels import (
    LABELLERS,
    Labeller,
    LabelModel,
    apply_labellers,
    fit_label_model,
)
from fareline.llm.word_signals import N_FEATURES, Words

MAX_EXAMPLES = 6_000
QUALITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model (``labels``) and the linear scorer's hashed feature ``weights`` and ``intercept``."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self) -> Column:
        """Return the probability that ``text`` is high quality, based on all its words, or 0 if it has none."""

        def score_batch(texts: pa.Array) -> pa.Array:
            words = Words(texts)
            margins = self.intercept + words.mean(
                self.weights[words.features()].sum(axis=0)
            )
            return pa.array(np.where(words.counts > 0, sigmoid(margins), 0.0).round(6))

        return map_text_batches(score_batch, "double")


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_examples: int = MAX_EXAMPLES,
    l2_penalty: float = 1e-4,
) -> QualityModel:
    """Estimate the labellers' accuracies from all ``docs``, and train the scorer on at most ``max_examples`` of them.

    Votes are aggregated by pattern, giving at most ``3 ** len(labellers)`` rows. Training examples are sampled by a
    hash of id and text. With no examples, every text that contains words scores 0.5.
    """
    votes = _labeller_votes(labellers).alias("votes")
    pattern_counts = docs.select(votes).groupBy("votes").count().toArrow()
    patterns = _to_vote_matrix(pattern_counts, labellers)
    counts = pattern_counts["count"].to_numpy()
    order = np.lexsort(patterns.T)
    label_model = fit_label_model(patterns[order], counts[order])

    sampled = docs.select(
        "text",
        (pmod(xxhash64("doc_id", "text"), lit(1 << 52)) / (1 << 52)).alias("luck"),
    )
    sampled = sampled.filter(
        (col("luck") * int(counts.sum()) < max_examples) & col("text").rlike(r"\S")
    )
    examples = (
        sampled.select("luck", votes, _hashed_features().alias("features"))
        .orderBy("luck")
        .limit(max_examples)
        .toArrow()
    )
    weights = _fit_scorer(
        examples["features"],
        label_model.posterior(_to_vote_matrix(examples, labellers)),
        l2_penalty,
    )
    return QualityModel(label_model, weights[:-1], float(weights[-1]))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add or replace the ``quality_score`` and ``keep`` columns on every row of ``docs``.

    ``threshold`` is inclusive. Null, empty and blank texts score 0, and long texts are not truncated. Scores depend
    only on the text and need no shuffle. Duplicate rows are preserved, and empty input produces empty output.
    """
    return docs.withColumn("quality_score", model.score()).withColumn(
        "keep", col("quality_score") >= threshold
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` marks as ``keep``, leaving their columns unchanged."""
    return docs.filter(model.score() >= threshold)


def _labeller_votes(labellers: Sequence[Labeller]) -> Column:
    def label_batch(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * len(labellers)
        return pa.ListArray.from_arrays(
            offsets, apply_labellers(Words(texts), labellers).ravel()
        )

    return map_text_batches(label_batch, "array<tinyint>")


def _to_vote_matrix(table: pa.Table, labellers: Sequence[Labeller]) -> np.ndarray:
    return pc.list_flatten(table["votes"]).to_numpy().reshape(-1, len(labellers))


def _hashed_features() -> Column:
    """Return sparse term frequencies per hash bucket, with at most ``N_FEATURES`` entries for a text of any length."""

    def featurise_batch(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        flat_indices, counts = np.unique(
            words.owners * N_FEATURES + words.features(), return_counts=True
        )
        text_indices, buckets = np.divmod(flat_indices, N_FEATURES)
        frequencies = (counts / words.counts[text_indices]).astype(np.float32)
        entries = pa.StructArray.from_arrays(
            [buckets.astype(np.int16), frequencies], ["bucket", "share"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), entries
        )

    return map_text_batches(
        featurise_batch, "array<struct<bucket: smallint, share: float>>"
    )


def _fit_scorer(
    features: pa.ChunkedArray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression on soft targets. The last weight is the intercept."""
    row_indices = pc.list_parent_indices(features).to_numpy()
    buckets, frequencies = (
        field.to_numpy() for field in pc.list_flatten(features).flatten()
    )
    buckets, n_examples = buckets.astype(np.intp), max(len(targets), 1)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = weights[-1] + np.bincount(
            row_indices, weights[buckets] * frequencies, len(targets)
        )
        errors = (sigmoid(margins) - targets) / n_examples
        loss = (np.logaddexp(0, margins) - targets * margins).sum() / n_examples
        gradient = np.append(
            np.bincount(buckets, errors[row_indices] * frequencies, N_FEATURES),
            errors.sum(),
        )
        return (
            loss + l2_penalty * (weights @ weights) / 2,
            gradient + l2_penalty * weights,
        )

    return minimise(objective, N_FEATURES + 1, max_evaluations=100, tolerance=1e-5)
