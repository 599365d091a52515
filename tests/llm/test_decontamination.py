import random
import re
from itertools import islice

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fareline.llm import queries
from fareline.llm.benchmark_index import BenchmarkIndex
from fareline.llm.cgk import HashTable, RandomWalk
from fareline.llm.decontamination import drop_contaminated, mark_contamination
from fareline.llm.edit_distance import find_closest_passage
from fareline.llm.tables import BENCHMARK_SCHEMA
from tests.llm import corpus

BENCHMARK_ITEMS = [
    (item_id, corpus.prose(1000 + item_id, 15 + item_id)) for item_id in range(40)
]


def normalize_text(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def edit_distance_last_row(pattern: str, text: str, free_start: bool) -> np.ndarray:
    """Return the last row of the standard Levenshtein dynamic programming matrix."""
    characters = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    row = offsets * (not free_start)
    for character in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (characters != character))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row


@given(
    st.text("abé", min_size=1, max_size=12),
    st.text("abé", max_size=25),
    st.integers(0, 4),
)
def test_closest_passage_matches_reference_edit_distance(pattern, text, max_edits):
    max_edits = min(max_edits, len(pattern) - 1)
    min_distance = edit_distance_last_row(pattern, text, True).min()
    match = find_closest_passage(pattern, text, max_edits)
    if min_distance > max_edits:
        assert match is None
    else:
        assert (
            match[0]
            == min_distance
            == edit_distance_last_row(pattern, text[match[1] : match[2]], False)[-1]
        )


def test_pruning_walks_early_preserves_all_collisions():
    symbols = np.random.default_rng(2).integers(2, size=700).astype(np.uint8)
    walk = RandomWalk(3)
    starts = np.arange(0, 200, 10)
    ends = starts + np.arange(1, 100, 5)

    def get_sampled_positions(start: int) -> list[int]:
        position = np.array([start])
        key = np.ones(1, np.uint64)
        return [
            walk.advance(symbols, position, key, steps) or int(position[0])
            for steps in islice(walk.stretches(), 17)
        ]

    positions_by_start = [get_sampled_positions(start) for start in range(300)]
    expected = set()
    for window, (start, end) in enumerate(zip(starts, ends)):
        key = [
            symbols[position]
            for position in positions_by_start[start]
            if position < end
        ]
        expected |= {
            (offset, window)
            for offset, positions in enumerate(positions_by_start)
            if list(symbols[positions[: len(key)]]) == key
        }
    assert (
        set(
            zip(
                *HashTable(walk, symbols, starts, ends).collisions(
                    symbols, np.arange(300)
                )
            )
        )
        == expected
    )


def test_finds_fuzzy_matches_at_target_recall_with_exact_distance():
    rng, texts, expected = random.Random(7), [], []
    for seed in range(400):
        item_id, item = rng.choice(BENCHMARK_ITEMS)
        characters = list(normalize_text(item))
        for position in rng.sample(
            range(len(characters)), len(characters) // rng.choice([10, 10, 10, 6])
        ):
            characters[position] = rng.choice(["", "q", "q" + characters[position]])
        texts.append(
            f"{corpus.prose(seed, 20)} {''.join(characters)} {corpus.prose(-seed, 20)}"
        )
        distance = edit_distance_last_row(
            normalize_text(item), normalize_text(texts[-1]), True
        ).min()
        expected.append(
            [(item_id, distance)] if distance <= len(normalize_text(item)) // 10 else []
        )

    actual = [
        [match[:2] for match in matches]
        for matches in BenchmarkIndex(BENCHMARK_ITEMS, 0.1, 0.95).search(texts)
    ]
    assert all(
        matches in ([], expected_matches)
        for matches, expected_matches in zip(actual, expected)
    )
    assert 250 < sum(map(len, expected)) < 400 and sum(map(len, actual)) >= 0.95 * sum(
        map(len, expected)
    )


def test_higher_target_recall_uses_more_hash_tables():
    assert len(BenchmarkIndex(BENCHMARK_ITEMS, 0.1, 0.5).tables) < len(
        BenchmarkIndex(BENCHMARK_ITEMS, 0.1, 0.99).tables
    )


@pytest.mark.parametrize("n_words", [6, 3000])
def test_reaches_target_recall_for_very_short_and_very_long_items(n_words):
    items = [(item_id, corpus.prose(item_id, n_words)) for item_id in range(8)]
    index = BenchmarkIndex(items, 0.1, 0.95)
    assert index.recall >= 0.95
    assert [match[:2] for match in index.search([f"So {items[5][1]} it goes"])[0]] == [
        (5, 0)
    ]


def test_logs_unreachable_target_recall_and_still_finds_exact_matches(caplog):
    word = normalize_text(corpus.prose(1, 12)).replace(" ", "")
    assert BenchmarkIndex([(1, word)], 0.1, 0.999).search([word]) == [
        [(1, 0, 0, len(word))]
    ]
    assert "repetitions find only" in caplog.text


def test_query_finds_all_leaked_items_without_false_positives(spark, small_dir):
    connection = corpus.connect_duckdb(small_dir)
    items = [
        (item_id, normalize_text(text))
        for item_id, text in connection.sql("FROM benchmark ORDER BY 1").fetchall()
    ]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in connection.sql(
            "SELECT doc_id, text FROM documents"
        ).fetchall()
    }
    rows = queries.benchmark_decontamination(spark, small_dir).collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for row in rows:
        assert [match.item_id for match in row.matches] == [
            n for n, item in items if item in texts[row.doc_id]
        ]


@pytest.mark.parametrize("block_characters", [4_000, 1_000_000])
def test_handles_edge_case_rows_and_benchmark_items(spark, block_characters):
    cjk_text = "这是一个为测试而编造的句子它没有任何空格"
    edge_case_items = [
        BENCHMARK_ITEMS[0],
        (None, "Q7"),
        (50, None),
        (51, "?!"),
        (52, cjk_text),
    ]
    benchmark = spark.createDataFrame(
        BENCHMARK_ITEMS + edge_case_items, BENCHMARK_SCHEMA
    )
    prefix = f"😀 {corpus.prose(1, 30_000)} -- "
    uppercase_item = BENCHMARK_ITEMS[39][1].upper().replace(" ", ",\n ")
    contaminated_rows = [
        (20, f"{prefix}{uppercase_item} {BENCHMARK_ITEMS[0][1]}"),
        (None, "a q7"),
        (None, "a q7"),
        (4, f"前面{cjk_text}后面"),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(
            spark, corpus.make_edge_case_rows() + contaminated_rows
        )
    )

    marked = mark_contamination(docs, benchmark, block_characters=block_characters)
    matches_by_doc = {
        row.doc_id: list(map(tuple, row.matches))
        for row in marked.filter("contaminated").collect()
    }
    assert matches_by_doc.pop(20)[1:] == [
        (39, 0, len(prefix), len(prefix) + len(uppercase_item) - 1)
    ]
    assert matches_by_doc == {
        None: [(None, 0, 2, 4)],
        4: [(52, 0, 2, 2 + len(cjk_text))],
    }
    corpus.assert_keeps_other_columns(marked, ["contaminated", "matches"])
    clean_docs = drop_contaminated(docs, benchmark, block_characters=block_characters)
    assert corpus.collect_sorted(
        clean_docs, "doc_id", "text", "lang", "source"
    ) == sorted(corpus.make_edge_case_rows(), key=repr)


def test_handles_empty_inputs(spark):
    docs = corpus.numbered(spark, [BENCHMARK_ITEMS[0][1]])
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    assert corpus.collect_sorted(
        mark_contamination(docs, benchmark.limit(0)), "contaminated"
    ) == [(False,)]
    assert mark_contamination(docs.limit(0), benchmark).isEmpty()
    assert BenchmarkIndex(BENCHMARK_ITEMS, 0.1, 0.9).search(["", "?"]) == [[], []]
