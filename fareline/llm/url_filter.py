"""Allow or block URLs using rules, falling back to logistic regression on hashed character n-grams.

Parsing, feature extraction, gradient computation and scoring all use built-in Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exp,
    explode,
    get,
    greatest,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    sqrt,
    struct,
    tanh,
    transform,
    translate,
    when,
    xxhash64,
)

from fareline.functions.literals import array_literal
from fareline.llm.optimise import minimise
from fareline.operators.columns import with_pushdown_barrier
from fareline.session import checkpoint

NGRAM_LENGTHS = (3, 4, 5)
NUM_BUCKETS = 1 << 14
MAX_EXAMPLES = 5_000

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``. ``host`` must be lowercase."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per n-gram hash bucket and an intercept."""

    weights: Sequence[float]
    intercept: float

    def margin(self, buckets: Column) -> Column:
        """Return the log-odds of blocking. Features are scaled so that long URLs do not get extreme scores."""
        weights = array_literal(self.weights, "double")
        return self.intercept + aggregate(
            buckets,
            struct(lit(0.0).alias("total"), lit(0).alias("grams")),
            lambda acc, bucket: struct(
                (acc["total"] + get(weights, bucket)).alias("total"),
                (acc["grams"] + 1).alias("grams"),
            ),
            lambda acc: acc["total"] * _feature_scale(acc["grams"]),
        )

    def block_probability(self, host: Column, path: Column) -> Column:
        return _sigmoid(self.margin(hash_ngrams(host, path, len(self.weights))))


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z. Empty if missing."""
    return translate(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if missing."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def hash_ngrams(host: Column, path: Column, num_buckets: int) -> Column:
    """Return the hash bucket of each character n-gram. Host and path get boundary markers and are hashed separately."""

    def hash_component(name: str, component: Column) -> Column:
        padded = concat(lit("^"), component, lit("$"))
        ngrams = concat(
            *(
                regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))."))
                for n in NGRAM_LENGTHS
            )
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(name), ngram), lit(num_buckets))
        )

    return concat(hash_component("host", host), hash_component("path", path))


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule (null if none matches).

    Ties are broken in favour of block rules, then by name.
    """
    parsed_df = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    dotted_host = concat(lit("."), "host")
    path = col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    conditions = [
        dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path)
        for rule in sorted_rules
    ]

    def select_first_match(values: Sequence[str]) -> Column:
        return coalesce(*map(when, conditions, values), lit(None).cast("string"))

    names = [rule.name for rule in sorted_rules]
    verdicts = [rule.verdict for rule in sorted_rules]
    return parsed_df.withColumns(
        {"rule": select_first_match(names), "verdict": select_first_match(verdicts)}
    )


def label_by_terms(pages: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Add ``blocked``: whether the URL contains any of ``terms`` as a whole word, or null if the URL is null.

    Use this to generate training data when there are no manual labels. A model trained on it also catches concatenated
    or misspelt terms.
    """
    words = split(lower("url"), "[^a-z]+")
    return pages.withColumn(
        "blocked", arrays_overlap(words, array_literal(terms, "string"))
    )


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_buckets: int = NUM_BUCKETS,
    l2_penalty: float = 1e-3,
    max_passes: int = 20,
) -> UrlModel:
    """Train on ``url`` and the boolean label ``blocked``, using at most ``max_examples`` rows, up to half per class.

    Rows are sampled by a hash of all columns. The sample is deduplicated and rows with a null label are skipped. With
    no training examples, the model predicts a probability of 0.5 for every URL.
    """
    hashed_df = labelled_df.select("url", "blocked", xxhash64("*").alias("luck"))
    blocked_df, allowed_df = (
        hashed_df.filter(condition).orderBy("luck").limit(max_examples // 2)
        for condition in ("blocked", "!blocked")
    )
    sample_df = blocked_df.union(allowed_df).drop("luck").distinct()
    ngram_buckets = hash_ngrams(
        extract_host(col("url")), extract_path(col("url")), num_buckets
    )
    examples_df = checkpoint(
        sample_df.select(
            ngram_buckets.alias("buckets"), col("blocked").cast("double").alias("label")
        )
    )
    n_examples = max(examples_df.count(), 1)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = l2_penalty * (weights @ weights) / 2
        gradient = l2_penalty * weights
        for bucket, bucket_gradient, bucket_loss in _compute_loss_and_gradients(
            examples_df, _model(weights)
        ).collect():
            gradient[bucket] += bucket_gradient / n_examples
            loss += bucket_loss / n_examples
        return loss, gradient

    return _model(minimise(objective, num_buckets + 1, max_passes, tolerance=1e-3))


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to every row, without a shuffle.

    Existing columns with these names are overwritten. If no rule matches, ``rule`` is null and the URL is blocked when
    its probability exceeds ``threshold``. URLs that are null or lack ``://`` get an empty host and path and fall back
    to the model. Long URLs are not truncated, duplicate rows get the same verdict, and empty input yields empty output.
    """
    probability = model.block_probability(col("host"), col("path"))
    scored_df = apply_rules(pages, rules).withColumn("block_probability", probability)
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return scored_df.withColumn("verdict", coalesce("verdict", model_verdict))


def _model(weights: np.ndarray) -> UrlModel:
    return UrlModel(weights[:-1].round(8).tolist(), float(weights[-1]))


def _compute_loss_and_gradients(examples_df: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the gradient of the total log loss per bucket. Bucket -1 is the intercept, and its row holds the loss."""
    margin, label = col("margin"), col("label")
    loss = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - label * margin
    scored_df = with_pushdown_barrier(examples_df, margin=model.margin(col("buckets")))
    scored_df = with_pushdown_barrier(
        scored_df,
        error=_sigmoid(margin) - label,
        loss=loss,
        scale=_feature_scale(size("buckets")),
    )
    exploded_df = scored_df.select(
        "error", "loss", "scale", explode(array_append("buckets", -1)).alias("bucket")
    )
    is_intercept = col("bucket") == -1
    return exploded_df.groupBy("bucket").agg(
        F.sum(col("error") * when(is_intercept, 1.0).otherwise(col("scale"))),
        F.sum(when(is_intercept, col("loss")).otherwise(0.0)),
    )


def _feature_scale(ngram_count: Column) -> Column:
    return 1 / sqrt(greatest(ngram_count, lit(1)))


def _sigmoid(margin: Column) -> Column:
    return 0.5 + 0.5 * tanh(margin / 2)
