"""Find similar fingerprints in hot buckets, where large near-duplicate groups make a self-join too expensive.

The input has ``bucket`` and ``fingerprint`` columns. Each bucket is split into tiles, and each tile pair produces a
spanning forest rather than all of its matching pairs.

When there are too many tile pairs, a sorted-neighbourhood pass runs first. It takes linear time and connects most of
each group, so the exact search that follows only compares the remaining fingerprints against their buckets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fareline.llm.components import find_component_roots
from fareline.operators.joins import join_lookup_table
from fareline.session import checkpoint

TILE_SIZE = 1024

# Small enough for a run's pairwise distance matrix to fit in a core's CPU cache.
RUN_LENGTH = 128

_EDGES_SCHEMA = "a bigint, b bigint"


def build_all_tile_pairs(hot_buckets: DataFrame) -> DataFrame:
    """Return (``left``, ``right``) tiles covering all member pairs in each bucket. ``count`` is the bucket size."""
    n_tiles = _num_tiles(col("count"))
    tile = pmod(xxhash64("fingerprint"), n_tiles)
    return _join_tile_pairs(
        hot_buckets.withColumns(
            {"tile": tile, "tiles": n_tiles, "straggler_tiles": n_tiles}
        )
    )


def build_neighbour_edges(hot_buckets: DataFrame, max_distance: int) -> DataFrame:
    """Build edges within runs of fingerprints that are adjacent in bucket sort order, and so share leading bits."""

    def build_run_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for start in range(0, len(fingerprints), RUN_LENGTH):
                yield _build_spanning_forest(
                    np.unique(fingerprints[start : start + RUN_LENGTH]), max_distance
                )

    sorted_df = hot_buckets.repartitionByRange(
        "bucket", "fingerprint"
    ).sortWithinPartitions("bucket", "fingerprint")
    return sorted_df.mapInArrow(build_run_edges, _EDGES_SCHEMA)


def build_unresolved_tile_pairs(hot_buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (``left``, ``right``) tiles covering all member pairs in each bucket that ``labels`` has not connected.

    Members outside a bucket's largest component go in the first ``straggler_tiles`` tiles, which are paired with every
    tile. The remaining tiles are never paired with each other. Both inputs must be materialized.
    """
    labelled = join_lookup_table(
        hot_buckets, labels.toDF("fingerprint", "label"), "fingerprint", ["bucket"]
    )
    labelled = labelled.withColumn("label", coalesce("label", "fingerprint"))
    members = join_lookup_table(
        labelled, _count_tiles_per_bucket(labelled), "bucket", ["fingerprint"]
    ).filter(isnotnull("tiles"))

    fingerprint_hash = xxhash64("fingerprint")
    first_main_tile = col("straggler_tiles")
    main_tile = first_main_tile + pmod(fingerprint_hash, col("tiles") - first_main_tile)
    tile = when(col("label") == col("main"), main_tile).otherwise(
        pmod(fingerprint_hash, first_main_tile)
    )
    return _join_tile_pairs(members.withColumn("tile", tile))


def build_edges_between_tiles(tile_pairs: DataFrame, max_distance: int) -> DataFrame:
    """Build edges that connect each ``left`` tile member to the ``right`` tile members within ``max_distance``."""

    def build_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["left"], batch["right"]):
                left, right = (tile.values.to_numpy() for tile in pair)
                matches = _within_hamming_distance(left, right, max_distance)
                yield _build_spanning_forest(
                    np.union1d(left[matches.any(axis=1)], right[matches.any(axis=0)]),
                    max_distance,
                )

    return tile_pairs.mapInArrow(build_tile_edges, _EDGES_SCHEMA)


def _join_tile_pairs(members: DataFrame) -> DataFrame:
    """Pair each of the first ``straggler_tiles`` tiles with itself and later tiles. Per-pair join keys avoid skew."""
    first_main_tile = col("straggler_tiles")
    tiles = members.groupBy("bucket", "tiles", first_main_tile, "tile").agg(
        collect_list("fingerprint").alias("members")
    )
    later_tiles = sequence("tile", col("tiles") - 1)
    earlier_tiles = sequence(lit(0), least("tile", first_main_tile - 1))
    left = tiles.filter(col("tile") < first_main_tile).select(
        "bucket", "tile", explode(later_tiles), "members"
    )
    right = tiles.select("bucket", explode(earlier_tiles), "tile", "members")
    join_keys = ["bucket", "low", "high"]
    return (
        left.toDF(*join_keys, "left")
        .join(right.toDF(*join_keys, "right").hint("merge"), join_keys)
        .select("left", "right")
    )


def _num_tiles(n_members: Column) -> Column:
    return ceil(n_members / TILE_SIZE)


def _count_tiles_per_bucket(labelled: DataFrame) -> DataFrame:
    """Count the tiles needed for each bucket that has more than one component.

    ``main`` is the largest component's label, ``tiles`` the total, and ``straggler_tiles`` the count for all others.
    """
    sizes = labelled.groupBy("bucket", "label").count()
    buckets = sizes.groupBy("bucket").agg(
        F.max(struct("count", "label")).alias("main"), F.sum("count").alias("all")
    )
    n_unresolved_tiles = _num_tiles(col("all") - col("main.count"))
    return checkpoint(
        buckets.filter(n_unresolved_tiles > 0).select(
            "bucket",
            col("main.label").alias("main"),
            (n_unresolved_tiles + _num_tiles(col("main.count"))).alias("tiles"),
            n_unresolved_tiles.alias("straggler_tiles"),
        )
    )


def _within_hamming_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    return (distances > 0) & (distances <= max_distance)


def _build_spanning_forest(nodes: np.ndarray, max_distance: int) -> pa.RecordBatch:
    roots = nodes[
        find_component_roots(_within_hamming_distance(nodes, nodes, max_distance))
    ]
    return pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})
