import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from fareline.llm import gru, queries, tables
from fareline.llm.language_id import fit_language_model, identify_languages
from tests.llm import corpus

# Simulate a second language by transliterating the synthetic text into Greek letters.
LATIN_TO_GREEK = str.maketrans(
    "abcdefghijklmnopqrstuvwxyz", "αβψδεφγηιξκλμνοπςρστθωάχυζ"
)


@pytest.fixture(scope="module")
def model(spark):
    latin_rows = [(n, corpus.prose(n), "latin") for n in range(60)]
    greek_rows = [
        (n, corpus.prose(n).translate(LATIN_TO_GREEK), "greek") for n in range(60, 64)
    ]
    invalid_rows = [
        (None, "unlabelled", None),
        (70, None, "void"),
        (71, "123", "digits"),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, latin_rows + greek_rows + invalid_rows)
    )
    return fit_language_model(docs, max_windows=400, updates=30)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.ByteGru(
        *(param.astype(float) for param in gru.init_network(3, 4, rng))
    )
    windows = rng.integers(4, size=(7, 5))
    labels = rng.integers(3, size=5)
    windows[4:, 0] = gru.PADDING

    def compute_loss(weights: gru.ByteGru) -> float:
        true_label_probs = gru.predict_label_probabilities(weights, windows)[
            :, labels, np.arange(5)
        ]
        return -np.log(true_label_probs[windows != gru.PADDING]).mean()

    for name, gradient in (
        gru.compute_loss_gradients(network, windows, labels)._asdict().items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: getattr(network, name) + step}))
            for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_byte_predictions_use_bidirectional_context_and_ignore_padding():
    network = gru.init_network(2, 4, np.random.default_rng(1))
    middle_probs = gru.predict_label_probabilities(
        network, np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    )[1, 0]
    assert len(set(middle_probs)) == 3
    padded_probs = gru.predict_label_probabilities(
        network, np.array([[1, 2, 3, gru.PADDING, gru.PADDING]]).T
    )
    assert (
        padded_probs[1, 0, 0] == pytest.approx(middle_probs[0])
        and not padded_probs[3:].any()
    )


def test_document_probabilities_are_mean_pooled_over_all_bytes(model):
    latin_text = corpus.prose(100, 3000)
    greek_text = corpus.prose(101, 9000).translate(LATIN_TO_GREEK)
    byte_probs = model.byte_probabilities(latin_text + greek_text)
    boundary = len(latin_text.encode())
    assert model.languages == ("greek", "latin") and len(byte_probs) == boundary + len(
        greek_text.encode()
    )
    assert (
        byte_probs[:boundary, 1].mean() > 0.9 and byte_probs[boundary:, 0].mean() > 0.9
    )
    pooled_probs = model.pooled_probabilities(pa.array(["", latin_text + greek_text]))
    assert (
        pooled_probs[1] == pytest.approx(byte_probs.mean(axis=0, dtype=float), abs=1e-5)
        and not pooled_probs[0].any()
    )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    true_labels = dict(
        corpus.connect_duckdb(small_dir)
        .sql("SELECT doc_id, lang FROM documents")
        .fetchall()
    )
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    masked_lang = when(col("doc_id").isin(held_out_ids), "leaked").otherwise(
        col("lang")
    )
    tables.read_documents(spark, small_dir).withColumn(
        "lang", masked_lang
    ).write.parquet(f"{tmp_path}/documents.parquet")

    predictions = queries.language_id(spark, str(tmp_path))
    assert corpus.get_executed_plan(predictions).count("over_slices") == 1
    rows = predictions.collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids and len(
        rows
    ) == len(true_labels)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_handles_edge_case_rows(spark, model):
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(
            spark, [*corpus.make_edge_case_rows(), (10, "12 + ½ = ?")]
        )
    )
    predictions = identify_languages(docs, model)
    rows = predictions.collect()
    assert len(rows) == len(corpus.make_edge_case_rows()) + 1
    undetermined_ids = {
        row.doc_id
        for row in rows
        if (row.lang_pred, row.score, row.lang_scores) == ("und", 0, None)
    }
    assert undetermined_ids == {1, 2, 3, 10}
    assert all(row.lang_pred == "latin" for row in rows if row.doc_id in (4, 8, None))
    corpus.assert_keeps_other_columns(predictions, ["lang_pred", "score"])

    untrained_model = fit_language_model(docs.limit(0))
    assert set(
        corpus.collect_sorted(identify_languages(docs, untrained_model), "lang_pred")
    ) == {("und",)}
    assert identify_languages(docs.limit(0), untrained_model).isEmpty()
