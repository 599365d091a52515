import random
import re
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from fareline.llm import crowds, queries, simhash
from tests.llm import corpus


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, components = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components


def test_simhash_dedup_matches_all_pairs_comparison(spark, small_dir, either_join):
    texts = (
        corpus.connect_duckdb(small_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    components = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ],
    )
    assert any(
        fingerprints[doc_id] != fingerprints[components[doc_id]]
        for doc_id in fingerprints
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    ]
    assert corpus.collect_sorted(queries.simhash_dedup(spark, small_dir)) == sorted(
        expected, key=repr
    )


def test_fingerprint_matches_reference_for_short_and_unusual_texts(spark):
    texts = [
        None,
        "",
        " \x0b",
        "One",
        "a B\tc",
        "a b c d e",
        "É é\xa0x\x1cy \x85 z\r\nw",
        "a a a a a a b",
    ]
    actual = (
        corpus.numbered(spark, texts)
        .select(simhash.fingerprint(), xxhash64(lit("one")))
        .collect()
    )
    assert [row[0] % 2**64 for row in actual] == [
        reference_fingerprint(text) for text in texts
    ]
    assert actual[3][0] == actual[3][1]


@pytest.mark.parametrize(
    "huge, run_length", [(simhash.HUGE_BUCKET, crowds.RUN_LENGTH), (200, 2)]
)
def test_hot_bucket_emits_few_edges_and_preserves_connectivity(
    spark, monkeypatch, huge, run_length
):
    monkeypatch.setattr(simhash, "HUGE_BUCKET", huge)
    monkeypatch.setattr(crowds, "TILE_SIZE", 256)
    monkeypatch.setattr(crowds, "RUN_LENGTH", run_length)
    spies = {
        name: Mock(wraps=getattr(simhash, name))
        for name in ("connected_components", "merge_components")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(simhash, name, spy)
    rng = random.Random(3)
    base_fingerprint = 0x9F3A_5C71_0E42_D8B6
    bit_flips = (rng.sample(range(64), rng.choice([2, 2, 5, 9])) for _ in range(2500))
    variants = {
        base_fingerprint ^ sum(1 << bit for bit in flipped_bits)
        for flipped_bits in bit_flips
    }
    fingerprints = np.array(sorted(variants), np.uint64)
    signed = fingerprints.view(np.int64)
    close_pairs = signed[
        np.argwhere(
            np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4, 1)
        )
    ].tolist()

    labels = simhash.cluster_fingerprints(
        spark.createDataFrame([(n,) for n in signed.tolist()], "fingerprint long")
    ).collect()
    assert reference_connected_components(
        signed.tolist(), labels
    ) == reference_connected_components(signed.tolist(), close_pairs)
    label_by_node = dict(labels)
    assert len(label_by_node) == len(labels) and all(
        label_by_node[a] == label_by_node[b] for a, b in close_pairs
    )
    assert spies["merge_components"].called == (huge < len(variants))
    assert (
        sum(spy.call_args.args[-1].count() for spy in spies.values() if spy.called)
        < len(close_pairs) / 10
    )


def test_tile_pairs_skip_already_connected_nodes(spark, monkeypatch):
    monkeypatch.setattr(crowds, "TILE_SIZE", 64)
    connected_nodes, isolated_node = range(4096), -1
    bucket_df = spark.createDataFrame(
        [(0, n) for n in (*connected_nodes, isolated_node)],
        "bucket long, fingerprint long",
    )
    labels_df = spark.createDataFrame(
        [(n, 0) for n in connected_nodes], "node long, label long"
    )
    pairs = crowds.build_unresolved_tile_pairs(bucket_df, labels_df).collect()
    assert all(pair.left == [isolated_node] for pair in pairs)
    assert sorted(n for pair in pairs for n in pair.right) == [
        isolated_node,
        *connected_nodes,
    ]


def test_tile_pairs_cover_all_unconnected_pairs_in_a_bucket(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(crowds, "TILE_SIZE", 4)
    label_by_node = {n: 0 if n < 30 else n // 5 * 5 for n in range(45)}
    buckets_df = spark.createDataFrame(
        [(n % 2, n) for n in range(60)], "bucket long, fingerprint long"
    )
    pairs_df = crowds.build_unresolved_tile_pairs(
        buckets_df,
        spark.createDataFrame(list(label_by_node.items()), "node long, label long"),
    )
    candidate_pairs = {
        (min(a, b), max(a, b))
        for left, right in pairs_df.collect()
        for a in left
        for b in right
    }
    assert candidate_pairs >= {
        (a, b)
        for a in range(60)
        for b in range(a, 60, 2)
        if label_by_node.get(a, a) != label_by_node.get(b, b)
    }


@pytest.mark.parametrize("corpus_size", [0, 10**9, 10**11])
@pytest.mark.parametrize("distance", [0, 3, 4])
def test_close_fingerprints_share_a_mask_at_any_corpus_size(corpus_size, distance):
    masks = [mask % 2**64 for mask in simhash.build_block_masks(distance, corpus_size)]
    rng = random.Random(5)
    assert (
        corpus_size / 2 ** min(mask.bit_count() for mask in masks)
        <= simhash.HOT_BUCKET_THRESHOLD
    )
    for _ in range(500):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(not differing_bits & mask for mask in masks)


def test_handles_edge_case_rows(spark):
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, corpus.make_edge_case_rows())
    )
    expected = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (4, 4),
        (4, 4),
        (None, None),
        (None, 4),
        (-7, -7),
        (8, 8),
        (9, 9),
    ]
    assert corpus.collect_sorted(
        simhash.find_near_duplicate_groups(docs), "doc_id", "component_id"
    ) == sorted(expected, key=repr)
    assert simhash.find_near_duplicate_groups(docs.limit(0)).isEmpty()
