"""Data skew tests: identical rows (same id too) can dominate a corpus and must not all land in one task."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from fareline.llm.conflict_packing import number_duplicate_rows
from fareline.llm.decontamination import mark_contamination
from fareline.llm.exact_dedup import mark_exact_duplicates
from fareline.llm.line_dedup import drop_repeated_lines
from fareline.llm.simhash import drop_near_duplicates
from fareline.llm.tables import BENCHMARK_SCHEMA
from fareline.operators import joins
from tests.llm import corpus

REPEATS = 2000
PASSAGE = "one\ntwo\nthree"


@pytest.fixture
def docs(spark, monkeypatch, set_conf) -> DataFrame:
    """Return one document with id 0 and many duplicates with a null id. Joins are planned as for large tables."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    ids_df = spark.range(REPEATS + 1, numPartitions=16)
    return ids_df.select(
        when(col("id") == 0, col("id")).alias("doc_id"), lit(PASSAGE).alias("text")
    )


def assert_not_skewed(df: DataFrame) -> None:
    assert max(df.rdd.glom().map(len).collect()) <= REPEATS / 2


def test_mark_exact_duplicates_avoids_skew(docs):
    marked_df = mark_exact_duplicates(docs)
    assert corpus.collect_sorted(marked_df.groupBy("keep_id", "kept").count()) == [
        (0, False, REPEATS),
        (0, True, 1),
    ]
    assert_not_skewed(marked_df)


def test_drop_repeated_lines_avoids_skew(docs):
    cleaned_df = drop_repeated_lines(docs)
    assert corpus.collect_sorted(cleaned_df.groupBy("doc_id", "text").count()) == [
        (0, PASSAGE, 1),
        (None, "", REPEATS),
    ]
    assert_not_skewed(cleaned_df)


def test_mark_contamination_avoids_skew_with_multi_block_benchmark(spark, docs):
    benchmark_df = spark.createDataFrame(
        [(1, "two three"), (2, "four")], BENCHMARK_SCHEMA
    )
    marked_df = mark_contamination(docs, benchmark_df, block_characters=1)
    assert corpus.collect_sorted(marked_df.groupBy("matches.item_id").count()) == [
        ([1], REPEATS + 1)
    ]
    assert_not_skewed(marked_df)


def test_drop_near_duplicates_keeps_one_of_identical_rows(docs):
    assert corpus.collect_sorted(
        drop_near_duplicates(docs.filter(isnull("doc_id")))
    ) == [(None, PASSAGE)]


def test_number_duplicate_rows_avoids_skew(docs):
    numbered_df = number_duplicate_rows(docs, run_length=30)
    expected = [(0, 1), *((None, repeat) for repeat in range(1, REPEATS + 1))]
    assert corpus.collect_sorted(numbered_df, "doc_id", "repeat") == sorted(
        expected, key=repr
    )
    assert_not_skewed(numbered_df)
