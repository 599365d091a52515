import pytest
from pyspark.sql.functions import length

from fareline.llm import queries
from fareline.llm.exact_dedup import (
    content_hash,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from fareline.llm.sql_equivalents import EXACT_DEDUP_SQL
from tests.comparison import assert_matches_sql
from tests.llm import corpus


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, small_dir),
        corpus.connect_duckdb(small_dir),
        EXACT_DEDUP_SQL,
    )


@pytest.mark.parametrize(
    ("keep", "digest"),
    [("smallest", content_hash), ("largest", lambda text: length(text) % 2)],
)
def test_deduplicates_only_identical_texts_despite_hash_collisions(
    spark, either_join, keep, digest
):
    rows = [row[:2] for row in corpus.make_edge_case_rows()] + [
        (20 + n, ["ab", "Ab", "ab ", "ba"][n % 4]) for n in range(21)
    ]
    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = {"smallest": min, "largest": max}[keep](
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected.append((doc_id, text, keep_id, len(group_ids), keep_id == doc_id))

    docs = corpus.make_documents_df(spark, rows)
    marked = corpus.collect_sorted(
        mark_exact_duplicates(docs, keep, digest),
        "doc_id",
        "text",
        "keep_id",
        "group_size",
        "kept",
    )
    assert marked == sorted(expected, key=repr)
    expected_deduped = {row[:2] for row in expected if row[-1]}
    assert corpus.collect_sorted(
        drop_exact_duplicates(docs, keep, digest), "doc_id", "text"
    ) == sorted(expected_deduped, key=repr)


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs = corpus.with_conflicting_columns(corpus.numbered(spark, ["a", "a"]))
    corpus.assert_keeps_other_columns(
        mark_exact_duplicates(docs), ["keep_id", "group_size", "kept"]
    )
    assert mark_exact_duplicates(docs.limit(0)).isEmpty()
