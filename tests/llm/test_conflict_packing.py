import random
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st

from fareline.llm import queries
from fareline.llm.conflict_packing import (
    DEFAULT_BIN_CAPACITY,
    pack_best_fit,
    pack_with_conflicts,
)
from tests.llm import corpus

LENGTHS_SCHEMA = "doc_id long, source string, cluster long, n_tokens long"
_LABEL_STRATEGY = st.none() | st.integers(0, 3)


def assert_valid_bins(chunks: list, capacity: int, max_per_source: int) -> int:
    """Assert that each bin is contiguous and within its capacity, source and cluster limits. Return the bin count."""
    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.bin_offset, chunk.n_tokens)):
        bins[chunk.bin_id].append(chunk)
    for bin_chunks in bins.values():
        *offsets, total_tokens = accumulate(
            (chunk.n_tokens for chunk in bin_chunks), initial=0
        )
        assert [
            chunk.bin_offset for chunk in bin_chunks
        ] == offsets and total_tokens <= capacity
        assert all(
            n <= max_per_source
            for source, n in Counter(c.source for c in bin_chunks).items()
            if source is not None
        )
        assert all(
            n == 1
            for cluster, n in Counter(c.cluster for c in bin_chunks).items()
            if cluster is not None
        )
    return len(bins)


@given(
    st.lists(
        st.tuples(st.integers(0, 10), _LABEL_STRATEGY, _LABEL_STRATEGY),
        min_size=1,
        max_size=40,
    ),
    st.integers(1, 3),
)
def test_best_fit_matches_brute_force(chunks, max_per_source):
    bins, expected = [], []
    for size, source, cluster in chunks:
        candidates = [
            (-sum(chunk[0] for chunk in bin_chunks), bin_id)
            for bin_id, bin_chunks in enumerate(bins)
            if sum(chunk[0] for chunk in bin_chunks) + size <= 10
            and (
                source is None
                or [chunk[1] for chunk in bin_chunks].count(source) < max_per_source
            )
            and (cluster is None or cluster not in [chunk[2] for chunk in bin_chunks])
        ]
        negated_offset, bin_id = min(candidates, default=(0, len(bins)))
        bins += [[]] * (not candidates)
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -negated_offset))
    assert pack_best_fit(*zip(*chunks), 10, max_per_source) == expected


def test_preserves_all_tokens_with_skewed_keys_and_edge_case_rows(spark):
    rng = random.Random(8)
    rows = [
        (n, rng.choice("aaabcdefg"), rng.choice([0, n, n]), rng.randrange(130))
        for n in range(900)
    ]
    rows += [
        (None, None, None, None),
        (-1, "a", None, -5),
        (-2, None, 1, 1234),
        *[(-3, "b", 2, 100)] * 40,
    ]
    docs = corpus.with_conflicting_columns(spark.createDataFrame(rows, LENGTHS_SCHEMA))
    packed = pack_with_conflicts(docs, capacity=100, max_per_source=2, shard_pieces=200)
    assert_valid_bins(packed.collect(), 100, 2)

    lengths = [(row[0], max(row[3] or 0, 0)) for row in rows]
    expected = [
        (n, start, min(100, size - start))
        for n, size in lengths
        for start in range(0, max(size, 1), 100)
    ]
    assert corpus.collect_sorted(packed, "doc_id", "token_start", "n_tokens") == sorted(
        expected, key=repr
    )
    assert corpus.collect_sorted(packed) == corpus.collect_sorted(
        pack_with_conflicts(docs.repartition(3), 100, 2, 200)
    )
    assert pack_with_conflicts(docs.limit(0)).isEmpty()


def test_query_packs_all_documents_with_high_bin_utilization(spark, small_dir):
    chunks = queries.best_fit_packing(spark, small_dir).collect()
    doc_ids = (
        corpus.connect_duckdb(small_dir).sql("SELECT doc_id FROM documents").fetchall()
    )
    assert {(chunk.doc_id,) for chunk in chunks} == set(doc_ids)
    assert sum(
        chunk.n_tokens for chunk in chunks
    ) >= 0.98 * DEFAULT_BIN_CAPACITY * assert_valid_bins(
        chunks, DEFAULT_BIN_CAPACITY, 1
    )
