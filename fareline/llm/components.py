"""Distributed connected components for graphs that may not fit on one machine."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from fareline.operators.joins import join_lookup_table
from fareline.session import checkpoint

LINKS_AT_ONCE = 1 << 19


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` (``a``, ``b``) with a representative node of its component as ``label``.

    Uses randomised contraction. Each iteration ranks the nodes in a new pseudo-random order and merges every node into
    the lowest-ranked node it can reach within any chunk of about ``LINKS_AT_ONCE`` edges. The edges between the
    resulting groups form the next graph. Each iteration removes at least a constant fraction of the nodes regardless
    of graph shape, so even a long chain converges in a logarithmic number of iterations.
    """
    edges = _materialize_and_coalesce(edges.select("a", "b"))
    label_history = []
    for seed in count():
        label_history.append(checkpoint(_label_by_min_rank(edges, seed)))
        edges = _materialize_and_coalesce(_contract_edges(edges, label_history[-1]))
        if edges.isEmpty():
            break
    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        labels = checkpoint(_compose_labels(previous_labels, labels))
    return labels


def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Update materialized ``labels`` from ``connected_components`` with additional ``edges``, which may add nodes."""
    cross_edges = checkpoint(_contract_edges(checkpoint(edges), labels))
    if cross_edges.isEmpty():
        return labels
    merged_labels = connected_components(cross_edges)
    return checkpoint(
        _compose_labels(labels, merged_labels).union(merged_labels).distinct()
    )


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, given a small symmetric boolean adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _materialize_and_coalesce(edges: DataFrame) -> DataFrame:
    """Checkpoint ``edges`` and coalesce to the larger of the chunk and core counts, as full chunks contract most."""
    checkpointed = checkpoint(edges)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    return checkpointed.coalesce(
        max(checkpointed.count() // LINKS_AT_ONCE + 1, parallelism)
    )


def _label_by_min_rank(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its lowest-ranked candidate. XXH64 is a bijection on 64-bit values, so ranks never tie."""

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= LINKS_AT_ONCE:
                yield _compute_local_labels(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _compute_local_labels(pa.Table.from_batches(buffer))

    ranked = edges.withColumns(
        {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    )
    candidates = ranked.mapInArrow(label_chunks, "node bigint, offer bigint")
    return candidates.groupBy("node").agg(
        min_by("offer", xxhash64(lit(seed), "offer")).alias("label")
    )


def _compute_local_labels(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the lowest-ranked node reachable through those edges."""
    endpoints, ranks = (
        np.append(edges[a], edges[b]) for a, b in (("a", "b"), ("rank_a", "rank_b"))
    )
    _, first_indices, inverse = np.unique(ranks, return_index=True, return_inverse=True)
    nodes = endpoints[first_indices]
    roots = np.arange(len(first_indices))
    pairs = inverse.reshape(2, -1)
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return pa.record_batch({"node": nodes, "offer": nodes[roots]})


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace endpoints with their labels, then drop self-loops and duplicates. Unlabelled nodes keep their id."""
    edges = join_lookup_table(edges, labels.toDF("a", "label_a"), "a", ["b"])
    edges = join_lookup_table(edges, labels.toDF("b", "label_b"), "b", ["a"])
    a = coalesce("label_a", "a")
    b = coalesce("label_b", "b")
    return (
        edges.filter(a != b)
        .select(least(a, b).alias("a"), greatest(a, b).alias("b"))
        .distinct()
    )


def _compose_labels(labels: DataFrame, parent_labels: DataFrame) -> DataFrame:
    """Remap each label in ``labels`` through ``parent_labels``, leaving unmatched labels unchanged."""
    resolved = join_lookup_table(
        labels, parent_labels.toDF("label", "final"), "label", ["node"]
    )
    return resolved.select("node", coalesce("final", "label").alias("label"))
