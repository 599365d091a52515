"""Near-duplicate detection with 64-bit SimHash fingerprints, bucketed by shared bit blocks and compared by Hamming distance.

Only fingerprints are shuffled, and each distinct fingerprint only once, however many documents share it.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from fareline.llm.components import connected_components, merge_components
from fareline.llm.crowds import (
    build_all_tile_pairs,
    build_edges_between_tiles,
    build_neighbour_edges,
    build_unresolved_tile_pairs,
)
from fareline.llm.identity import document_key
from fareline.llm.tasks import map_text_batches
from fareline.operators.joins import join_lookup_table, with_group_aggregates
from fareline.session import broadcast_if_small, checkpoint

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

# Buckets with more fingerprints than this are compared in tiles instead of with a row-level self-join.
HOT_BUCKET_THRESHOLD = 64

# Above this bucket size, neighbours are linked first so already connected tiles can be skipped. Only affects performance.
HUGE_BUCKET = 1 << 13

_SHINGLE_BATCH_SIZE = 1 << 12


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of ``text`` as a signed 64-bit integer: the bits set in over half its XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text that is null or has no words gets the fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_text_batches(fingerprint_batch, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``; other columns are ignored.

    Fingerprints within Hamming distance ``max_distance`` share an edge. ``component_id`` is the smallest id in the
    connected component, and is null only if all its ids are null. Texts without words are matched like any other, and
    a shared id does not create an edge. Duplicate rows are preserved, and empty input produces empty output.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    representative_id = when(~col("first.unnamed"), col("first.id"))
    return grouped.select(
        "doc_id", "fingerprint", representative_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return one unchanged row per ``find_near_duplicate_groups`` group: the one with the smallest id, nulls last.

    Ties on id are broken by text hash. If several rows have the same id and text, only one is kept.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    doc_counts = grouped.groupBy(
        "doc", (col("doc") == col("first")).alias("is_first")
    ).count()
    # List only documents with rows to drop: all rows of a non-representative, or all but one of a repeated representative.
    duplicates = checkpoint(doc_counts.filter(~col("is_first") | (col("count") > 1)))

    rows = docs.select(struct("*").alias("row"), document_key().alias("doc"))
    rows = join_lookup_table(rows, duplicates, "doc", counts="count")
    deduplicated = rows.filter(isnull("is_first"))
    if not duplicates.filter("is_first").isEmpty():
        deduplicated = deduplicated.unionByName(
            rows.filter("is_first").dropDuplicates(["doc"])
        )
    return deduplicated.select("row.*")


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return each fingerprint that has a match within ``max_distance`` as ``node``, with its component ``label``.

    ``fingerprints`` must be distinct and materialised. They are bucketed once per block mask. Small buckets are
    self-joined and hot buckets are compared in tiles. In huge buckets, neighbours are linked first and only tiles
    that remain disconnected are compared.
    """
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in build_block_masks(max_distance, fingerprints.count())
        )
    )
    # Bucket hash collisions are harmless: they only add candidate pairs.
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )
    entries = fingerprints.select("fingerprint", explode(masks).alias("mask")).select(
        bucket, "fingerprint"
    )
    hot_buckets = broadcast_if_small(
        entries.groupBy("bucket").count().filter(col("count") > HOT_BUCKET_THRESHOLD)
    )

    small_bucket_entries = entries.join(hot_buckets, "bucket", "left_anti")
    a, b = col("a"), col("b")
    candidates = small_bucket_entries.toDF("bucket", "a").join(
        small_bucket_entries.toDF("bucket", "b").hint("merge"), "bucket"
    )
    edges = candidates.filter(
        (a < b) & (bit_count(a.bitwiseXOR(b)) <= max_distance)
    ).select("a", "b")
    max_bucket_size = hot_buckets.agg(F.max("count")).first()[0] or 0
    is_huge = col("count") > HUGE_BUCKET
    if max_bucket_size > HOT_BUCKET_THRESHOLD:
        tile_pairs = build_all_tile_pairs(
            entries.join(hot_buckets.filter(~is_huge), "bucket")
        )
        edges = edges.union(build_edges_between_tiles(tile_pairs, max_distance))
    if max_bucket_size <= HUGE_BUCKET:
        return connected_components(edges.distinct())

    huge_bucket_entries = checkpoint(
        entries.join(hot_buckets.filter(is_huge), "bucket", "left_semi")
    )
    labels = connected_components(
        edges.union(build_neighbour_edges(huge_bucket_entries, max_distance)).distinct()
    )
    return merge_components(
        labels,
        build_edges_between_tiles(
            build_unresolved_tile_pairs(huge_bucket_entries, labels), max_distance
        ),
    )


def build_block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` match under at least one mask.

    At most ``max_distance`` blocks can differ, so there is one mask per combination of remaining blocks. A larger
    corpus gets more blocks and thus wider masks, which reduces false-positive candidates without changing the result.
    """
    if not 0 <= max_distance <= FINGERPRINT_BITS // 4:
        raise ValueError(
            f"The distance must lie between 0 and {FINGERPRINT_BITS // 4} bits"
        )
    n_shared = 2
    while n_fingerprints > HOT_BUCKET_THRESHOLD / 4 * 2 ** (
        FINGERPRINT_BITS * n_shared / (n_shared + max_distance)
    ):
        n_shared += 1
    n_blocks = n_shared + max_distance
    blocks = [
        sum(1 << bit for bit in range(first_bit, FINGERPRINT_BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return (
        np.array([sum(subset) for subset in combinations(blocks, n_shared)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    digests = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, key (``doc``) and ``fingerprint``, with the smallest key in its group (``first``)."""
    fingerprint_col = fingerprint(shingle_words).alias("fingerprint")
    rows = checkpoint(
        docs.select("doc_id", document_key().alias("doc"), fingerprint_col)
    )
    fingerprints = checkpoint(
        rows.groupBy("fingerprint").agg(
            F.min("doc").alias("own"), count("*").alias("rows")
        )
    )
    labels = cluster_fingerprints(fingerprints, max_distance).withColumnRenamed(
        "node", "fingerprint"
    )

    duplicates = fingerprints.join(labels, "fingerprint", "left").filter(
        isnotnull("label") | (col("rows") > 1)
    )
    duplicates = checkpoint(
        duplicates.withColumn("label", coalesce("label", "fingerprint"))
    )
    representatives = with_group_aggregates(
        duplicates, "label", ["fingerprint"], first=F.min("own")
    )
    representatives = checkpoint(
        representatives.select("fingerprint", coalesce("first", "own").alias("first"))
    )
    return join_lookup_table(rows, representatives, "fingerprint", ["doc"]).withColumn(
        "first", coalesce("first", "doc")
    )
