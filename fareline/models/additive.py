"""Additive models that sum one learned effect per factor, where a factor is any integer-valued categorical column.

Trips are pre-aggregated to one weighted row per combination of levels, so training iterations never scan raw trips.
Every observed level gets an effect, and trips are scored by joining against the effects table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    explode,
    lit,
    sqrt,
    stack,
)

from fareline.operators.joins import join_lookup_table
from fareline.session import checkpoint

# Ridge penalty, in units of trips. It does not scale with the data, so it mainly shrinks the effects of rare levels.
REGULARIZATION_PENALTY = 7.5


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with ``effects`` (``term``, ``effect``) per factor level. Null and unseen levels contribute 0."""

    intercept: float
    factors: Sequence[Column] = ()
    effects: DataFrame | None = None
    logistic: bool = False

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return ``df`` with the prediction in ``output_col``."""
        scored_df = df.withColumn(output_col, lit(self.intercept))
        total = col(output_col)
        for term in _encode_factors(self.factors):
            joined_df = join_lookup_table(
                scored_df.withColumn("term", term), self.effects, "term", df.columns
            )
            scored_df = joined_df.withColumn(
                output_col, total + coalesce("effect", lit(0.0))
            ).drop("term", "effect")
        return (
            scored_df.withColumn(output_col, 1 / (1 + exp(-total)))
            if self.logistic
            else scored_df
        )


def fit_linear_model(
    df: DataFrame, factors: Sequence[Column], target: Column, default: float
) -> AdditiveModel:
    """Fit a linear regression on ``target``. If ``df`` is empty, the model predicts ``default``."""
    return _fit_additive_model(df, factors, target, default, logistic=False)


def fit_logistic_model(
    df: DataFrame, factors: Sequence[Column], outcome: Column
) -> AdditiveModel:
    """Fit a logistic regression on a boolean ``outcome``. If ``df`` is empty, the model predicts 0.5."""
    return _fit_additive_model(df, factors, outcome.cast("double"), 0.5, logistic=True)


def _fit_additive_model(
    df: DataFrame,
    factors: Sequence[Column],
    target: Column,
    default: float,
    logistic: bool,
) -> AdditiveModel:
    factor_cols = {
        f"factor_{i}": factor.cast("long") for i, factor in enumerate(factors)
    }
    aggregated_df = (
        df.withColumns(factor_cols)
        .groupBy(*factor_cols)
        .agg(count("*").alias("weight"), avg(target).alias("label"))
    )
    terms = array(*_encode_factors([col(name) for name in factor_cols])).alias("terms")
    encoded_df = checkpoint(aggregated_df.select(terms, "label", "weight"))
    weight, label = col("weight"), col("label")
    mean, mean_square = (
        F.sum(weight * label**power) / F.sum(weight) for power in (1, 2)
    )
    stddev = sqrt(F.abs(mean_square - mean**2))
    n_trips, min_label, max_label, label_stddev = encoded_df.agg(
        F.sum(weight), F.min(label), F.max(label), stddev
    ).first()
    if min_label == max_label:
        return AdditiveModel(default if min_label is None else min_label)

    terms_df = (
        encoded_df.select(explode("terms").alias("term"))
        .filter(col("term").contains("="))
        .distinct()
    )
    vocabulary = sorted(terms_df.toArrow()["term"].to_pylist())
    training_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "features"
    ).transform(encoded_df)
    if logistic:
        outcomes = stack(
            lit(2), lit(1.0), weight * label, lit(0.0), weight * (1 - label)
        )
        training_df = training_df.select(
            "features", outcomes.alias("label", "weight")
        ).filter(weight > 0)
        estimator = LogisticRegression(
            regParam=REGULARIZATION_PENALTY / n_trips, tol=1e-4
        )
    else:
        # Spark's LinearRegression divides regParam by the label standard deviation, so multiply to compensate.
        estimator = LinearRegression(
            regParam=label_stddev * REGULARIZATION_PENALTY / n_trips
        )
    model = estimator.setWeightCol("weight").setStandardization(False).fit(training_df)
    effects_df = df.sparkSession.createDataFrame(
        pa.table({"term": vocabulary, "effect": model.coefficients.toArray()})
    )
    return AdditiveModel(model.intercept, factors, effects_df, logistic)


def _encode_factors(factors: Sequence[Column]) -> list[Column]:
    """Encode each factor as ``<factor index>=<level>``, or just the index if the level is null."""
    return [
        concat_ws("=", lit(i), factor.cast("long")) for i, factor in enumerate(factors)
    ]
