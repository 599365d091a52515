import numpy as np
import pytest

from fareline.llm import queries
from fareline.llm.quality import drop_low_quality, fit_quality_model, score_quality
from fareline.llm.weak_labels import fit_label_model
from tests.llm import corpus


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = corpus.prose(seed).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:3] * 40),
    ][seed % 4]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = np.where(rng.random((60_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((60_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((60_000, 5)) < 0.7)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)
    is_good = true_labels[:, 0] > 0
    assert np.mean((model.posterior(votes) > 0.5) == is_good) > np.mean(
        (votes.sum(axis=1) >= 0) == is_good
    )


def test_quality_classifier_matches_held_out_human_labels(spark, small_dir):
    labels = dict(
        corpus.connect_duckdb(small_dir)
        .sql("SELECT doc_id, quality FROM labels")
        .fetchall()
    )
    predictions = {
        row.doc_id: row.keep
        for row in queries.quality_classifier(spark, small_dir).collect()
    }
    assert (
        np.mean([predictions[doc_id] for doc_id, is_good in labels.items() if is_good])
        >= 0.995
    )
    assert (
        np.mean(
            [predictions[doc_id] for doc_id, is_good in labels.items() if not is_good]
        )
        <= 0.1
    )


def test_model_fitted_on_sample_generalizes_to_unseen_documents(spark):
    docs = corpus.numbered(
        spark, [*map(corpus.prose, range(400)), *map(junk, range(400, 500))]
    )
    model = fit_quality_model(docs, max_examples=300)
    assert np.array_equal(
        model.weights, fit_quality_model(docs.repartition(3), max_examples=300).weights
    )
    holdout_df = corpus.numbered(
        spark, [*map(corpus.prose, range(600, 620)), *map(junk, range(700, 720))]
    )
    assert sorted(
        row.doc_id for row in drop_low_quality(holdout_df, model).collect()
    ) == list(range(20))
    assert (
        corpus.get_executed_plan(score_quality(holdout_df, model)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_handles_edge_case_rows(spark):
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, corpus.make_edge_case_rows())
    )
    scored_df = score_quality(docs, fit_quality_model(docs))
    rows = scored_df.collect()
    assert len(rows) == len(corpus.make_edge_case_rows())
    assert {row.doc_id for row in rows if row.quality_score == 0 and not row.keep} == {
        1,
        2,
        3,
    }
    assert all(row.keep for row in rows if row.doc_id in (4, 8, None))
    corpus.assert_keeps_other_columns(scored_df, ["quality_score", "keep"])

    untrained_model = fit_quality_model(docs.limit(0))
    assert set(
        corpus.collect_sorted(
            score_quality(docs, untrained_model), "quality_score", "keep"
        )
    ) == {(0.0, False), (0.5, True)}
    assert score_quality(docs.limit(0), untrained_model).isEmpty()
