import random

from fareline.llm import queries
from fareline.llm.line_dedup import drop_repeated_lines
from fareline.llm.sql_equivalents import LINE_DEDUP_SQL
from tests.comparison import assert_matches_sql
from tests.llm import corpus


def test_query_matches_reference_sql(spark, small_dir):
    deduped = queries.line_dedup(spark, small_dir)
    assert_matches_sql(deduped, corpus.connect_duckdb(small_dir), LINE_DEDUP_SQL)


def test_merges_overlapping_and_adjacent_windows_into_ranges(spark):
    docs = corpus.numbered(
        spark,
        ["a\nb\nc\nd\nx\ny\nz", "new\na\nb\nc\nd\nown\nx\ny\nz\na\nb\nc", "a\nb\nd\nc"],
    )
    first, second, third = drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert (first.n_removed, third.n_removed, first.removed) == (0, 0, [])
    assert (second.text, second.n_lines, second.n_removed) == ("new\nown", 12, 10)
    assert [tuple(line_range) for line_range in second.removed] == [(1, 5), (6, 12)]


def test_matches_sequential_reference_implementation(spark, either_join):
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choices(["a", "b", "c", "d", "e", "", " "], k=rng.randrange(14)))
        for _ in range(150)
    ]
    seen, expected = set(), []
    for text in texts:
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines) - 2):
            window = tuple(lines[start : start + 3])
            if window in seen and "".join(window).strip():
                duplicate_indices |= {start, start + 1, start + 2}
            seen.add(window)
        expected.append(
            "\n".join(
                line for i, line in enumerate(lines) if i not in duplicate_indices
            )
        )
    deduped = drop_repeated_lines(corpus.numbered(spark, texts)).orderBy("doc_id")
    assert [row.text for row in deduped.collect()] == expected


def test_scales_to_document_with_many_lines_and_ranges(spark):
    text = "\n".join(f"{i}\na\nb\nc\n-{i}" for i in range(60_000))
    deduped = (
        drop_repeated_lines(corpus.numbered(spark, [text])).drop("removed").first()
    )
    assert (deduped.n_lines, deduped.n_removed) == (300_000, 3 * 59_999)
    assert deduped.text == "0\na\nb\nc" + text.replace("\na\nb\nc", "")[1:]


def test_handles_edge_case_rows(spark):
    passage = "one\ntwo\nthree"
    unchanged_rows = [
        row[:2] for row in corpus.make_edge_case_rows() if row[0] is not None
    ] + [(20, passage), (20, passage)]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(
            spark, [*unchanged_rows, (None, passage), (21, "a\n" * 30_000)]
        )
    )
    deduped = drop_repeated_lines(docs)
    assert corpus.collect_sorted(deduped, "doc_id", "text") == sorted(
        [*unchanged_rows, (None, ""), (21, "a\n")], key=repr
    )
    corpus.assert_keeps_other_columns(deduped, ["n_lines", "n_removed", "removed"])
    assert drop_repeated_lines(docs.limit(0)).isEmpty()
