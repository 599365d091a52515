"""Bin packing with conflicts: plan training sequences that mix sources and never contain duplicate texts."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from fareline.llm.tokenizer import Tokenizer, with_token_counts
from fareline.session import checkpoint

DEFAULT_BIN_CAPACITY = 2048
PIECES_PER_SHARD = 4096


@dataclass(slots=True)
class _Bin:
    """A bin's conflict state. ``full_sources`` and ``clusters`` are bitmasks of the values it no longer accepts."""

    full_sources: int = 0
    clusters: int = 0
    pieces_by_source: Counter = field(default_factory=Counter)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = DEFAULT_BIN_CAPACITY,
    max_per_source: int = 1,
) -> DataFrame:
    """Run ``pack_with_conflicts`` on the token count of each full ``text``, clustering exact duplicates.

    A null text is treated as empty and uses only the end-of-document token.
    """
    clustered = docs.select(
        "doc_id", "source", "text", xxhash64(coalesce("text", lit(""))).alias("cluster")
    )
    return pack_with_conflicts(
        with_token_counts(clustered, tokenizer), capacity, max_per_source
    )


def pack_with_conflicts(
    docs: DataFrame,
    capacity: int = DEFAULT_BIN_CAPACITY,
    max_per_source: int = 1,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign every token of ``docs`` (``doc_id``, ``source``, ``cluster``, ``n_tokens``) to a position in a bin.

    A bin holds at most ``capacity`` tokens, ``max_per_source`` pieces per source and one piece per duplicate cluster.
    Returns one row per piece, with ``doc_id``, ``source``, ``cluster``, ``token_start`` (offset in the document),
    ``n_tokens``, ``bin_id`` and ``bin_offset``. A document is split into pieces only if it exceeds the bin capacity.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, which are packed independently. This spreads a
    skewed source or cluster evenly and makes the result independent of how ``docs`` is partitioned.

    A null source or cluster never conflicts. A null or negative length counts as 0 and is still assigned. Duplicate
    rows are assigned separately. Other columns are ignored, and empty input produces empty output.
    """
    if min(capacity, max_per_source, shard_pieces) < 1:
        raise ValueError(
            "The capacity, the pieces per source and the shard size must be positive"
        )
    pieces = checkpoint(_split_into_pieces(docs, capacity, shard_pieces))
    n_shards = pieces.count() // shard_pieces + 1
    piece_schema = pieces.drop("repeat").schema
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in pieces.columns if name != "n_tokens"),
    ]

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(sort_keys)
        columns = (
            shard[name].to_pylist() for name in ("n_tokens", "source", "cluster")
        )
        bins, offsets = zip(*pack_best_fit(*columns, capacity, max_per_source))
        shard_id = shard["shard"][0].as_py()
        packed = shard.select(piece_schema.names).append_column(
            "bin_id", pa.array(shard_id + n_shards * b for b in bins)
        )
        return packed.append_column("bin_offset", pa.array(offsets))

    sharded = pieces.withColumn("shard", pmod(xxhash64(*pieces.columns), lit(n_shards)))
    output_schema = (
        StructType(list(piece_schema)).add("bin_id", "long").add("bin_offset", "long")
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, output_schema)


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
    max_per_source: int,
) -> list[tuple[int, int]]:
    """Return each piece's (bin, offset), using the best-fit bin without a conflict. Ties go to the oldest bin."""
    bins: list[_Bin] = []
    bins_by_free_space: list[tuple[int, int]] = []
    assignments = []
    for size, source_mask, cluster_mask in zip(
        sizes, _build_conflict_masks(sources), _build_conflict_masks(clusters)
    ):
        for rank in range(
            bisect_left(bins_by_free_space, (size, 0)), len(bins_by_free_space)
        ):
            target_bin = bins[bins_by_free_space[rank][1]]
            if not (
                target_bin.full_sources & source_mask
                or target_bin.clusters & cluster_mask
            ):
                free_space, bin_index = bins_by_free_space.pop(rank)
                break
        else:
            free_space = capacity
            bin_index = len(bins)
            target_bin = _Bin()
            bins.append(target_bin)
        assignments.append((bin_index, capacity - free_space))
        insort(bins_by_free_space, (free_space - size, bin_index))
        target_bin.clusters |= cluster_mask
        target_bin.pieces_by_source[source_mask] += 1
        if target_bin.pieces_by_source[source_mask] == max_per_source:
            target_bin.full_sources |= source_mask
    return assignments


def _build_conflict_masks(values: Sequence[Hashable]) -> list[int]:
    """Assign a distinct bit to each repeated value. None and unique values cannot conflict, so their mask is 0."""
    repeated = (
        value for value, n in Counter(values).items() if n > 1 and value is not None
    )
    mask_by_value = {value: 1 << index for index, value in enumerate(repeated)}
    return [mask_by_value.get(value, 0) for value in values]


def number_duplicate_rows(df: DataFrame, run_length: int) -> DataFrame:
    """Add ``repeat``, a 1-based row number among identical rows. Large groups are split into runs across tasks."""
    run_start, total = col("first"), col("count")
    runs = df.groupBy(*df.columns).count()
    runs = runs.withColumn("first", explode(sequence(lit(1), total, lit(run_length))))
    repeat = explode(
        sequence(run_start, least(run_start + run_length - 1, total))
    ).alias("repeat")
    return runs.repartition(*df.columns, run_start).select(*df.columns, repeat)


def _split_into_pieces(docs: DataFrame, capacity: int, shard_pieces: int) -> DataFrame:
    """Split documents into pieces that fit a bin. ``repeat`` salts duplicate rows so they also spread across shards."""
    length = greatest(col("n_tokens").cast("long"), lit(0)).alias("length")
    numbered = number_duplicate_rows(
        docs.select("doc_id", "source", "cluster", length), shard_pieces
    )
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(capacity))
    n_tokens = least(col("length") - col("token_start"), lit(capacity)).alias(
        "n_tokens"
    )
    pieces = numbered.withColumn("token_start", explode(starts))
    return pieces.select(
        "doc_id", "source", "cluster", "token_start", n_tokens, "repeat"
    )
