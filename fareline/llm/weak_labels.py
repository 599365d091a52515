"""Weak supervision: heuristic labelling functions vote, and expectation-maximisation estimates their accuracies."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

import numpy as np

from fareline.llm.optimise import sigmoid
from fareline.llm.word_signals import Words

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Prior pseudo-counts: each labeller is correct on 8 of 10 documents, and 8 of 10 documents are good.
_PRIOR_DOCUMENTS = 10
_PRIOR_SHARE = 0.8
_EMPTY_RANGE = (inf, inf)


@dataclass(frozen=True)
class Labeller:
    """Labels texts with at least ``min_words`` words whose ``measure`` is in the inclusive ``good`` or ``junk`` range."""

    measure: str
    good: tuple[float, float] = _EMPTY_RANGE
    junk: tuple[float, float] = _EMPTY_RANGE
    min_words: int = 1

    def vote(self, values: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        is_good, is_junk = (
            (low <= values) & (values <= high) for low, high in (self.good, self.junk)
        )
        return np.select(
            [n_words < self.min_words, is_junk, is_good], [ABSTAIN, JUNK, GOOD], ABSTAIN
        )


LABELLERS = (
    Labeller("plain", good=(0.65, 1), junk=(0, 0.35)),
    Labeller("short", good=(0.15, 0.7), junk=(0, 0.05), min_words=20),
    Labeller("closing", good=(0.06, 0.3), junk=(0, 0.01), min_words=40),
    Labeller("variety", good=(8, inf), junk=(0, 2), min_words=15),
    Labeller("shouted", junk=(0.5, 1), min_words=3),
    Labeller("noisy", junk=(0.25, 1), min_words=3),
    Labeller("echoed", junk=(0.6, 1)),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each labeller's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good) for each row of ``votes``, assuming labeller errors are independent."""
        return sigmoid(_log_odds(self.good_share) + votes @ _log_odds(self.accuracies))


def apply_labellers(words: Words, labellers: Sequence[Labeller]) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    metrics = words.measures()
    votes = [
        labeller.vote(metrics[labeller.measure], words.counts) for labeller in labellers
    ]
    return np.stack(votes, axis=1).astype(np.int8)


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_iter: int = 500
) -> LabelModel:
    """Fit the label model by expectation-maximisation on distinct vote ``patterns`` and their document ``counts``.

    Votes identify the model only up to a label flip, so every labeller's accuracy is floored at 0.5.
    """

    def smoothed_rate(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return (successes + _PRIOR_SHARE * _PRIOR_DOCUMENTS) / (
            trials + _PRIOR_DOCUMENTS
        )

    model = LabelModel(_PRIOR_SHARE, np.full(patterns.shape[1], _PRIOR_SHARE))
    for _ in range(max_iter):
        expected_good = counts * model.posterior(patterns)
        expected_correct = expected_good @ (patterns == GOOD) + (
            counts - expected_good
        ) @ (patterns == JUNK)
        accuracies = np.maximum(
            smoothed_rate(expected_correct, counts @ (patterns != ABSTAIN)), 0.5
        )
        previous = model
        model = LabelModel(
            float(smoothed_rate(expected_good.sum(), counts.sum())), accuracies
        )
        if (
            np.abs(model.accuracies - previous.accuracies).max()
            + abs(model.good_share - previous.good_share)
            < 1e-9
        ):
            break
    return model


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
