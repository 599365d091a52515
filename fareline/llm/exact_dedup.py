"""Exact deduplication using a 128-bit text hash, verified by byte comparison.

Full texts are compared without normalisation; null is treated as an empty string. Map-side aggregation shuffles each
distinct text at most once per input partition, however often it occurs. Empty input produces empty output.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    left,
    lit,
    md5,
    min_by,
    struct,
    unhex,
)

from fareline.operators.joins import join_lookup_table, salted_join
from fareline.session import broadcast_if_small, checkpoint

KeepStrategy = Literal["smallest", "largest"]
DigestFunction = Callable[[Column], Column]

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def content_hash(text: Column) -> Column:
    """Return the 16-byte MD5 digest. Collisions can be forged, so a hash match alone does not prove a duplicate."""
    return unhex(md5(text))


def mark_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    digest: DigestFunction = content_hash,
) -> DataFrame:
    """Add or replace the ``keep_id``, ``group_size`` and ``kept`` columns on every row of ``docs``.

    Among identical texts, the row with the smallest or largest ``doc_id`` is kept. A null id is kept only if its text
    has no other id. Rows with the same id and text all count towards ``group_size`` and get the same values.
    """
    hashed = _hash_documents(docs, digest)
    groups = checkpoint(_group_duplicates(hashed, keep).drop("bytes"))
    collisions = broadcast_if_small(
        groups.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    duplicate_groups = checkpoint(
        groups.filter(col("group_size") > 1).join(collisions, "hash", "left_anti")
    )

    # A hash with no collisions identifies exactly one text, so it is safe to use as the only join key.
    marked = join_lookup_table(
        hashed.join(collisions, "hash", "left_anti"),
        duplicate_groups,
        "hash",
        ["doc_id"],
        counts="group_size",
    )
    if not collisions.isEmpty():
        collision_rows = hashed.join(collisions, "hash", "left_semi")
        collision_groups = checkpoint(
            _group_duplicates(collision_rows, keep).drop("hash")
        )
        marked = marked.unionByName(
            salted_join(
                collision_rows,
                collision_groups,
                "bytes",
                ["doc_id"],
                counts="group_size",
            )
        )

    keep_id = coalesce("keep_id", "doc_id")
    return marked.select(
        "row.*",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    digest: DigestFunction = content_hash,
) -> DataFrame:
    """Return one unchanged row per distinct text: the one ``mark_exact_duplicates`` keeps, with arbitrary tie-breaking."""
    doc_id = col("row.doc_id")
    sort_key = struct(
        doc_id.isNull(), {"smallest": doc_id, "largest": bitwise_not(doc_id)}[keep]
    )
    # The grouping key already contains the text, so the row only needs to record whether its text was null.
    row_without_text = col("row").withField("text", left("row.text", lit(0)))
    rows = docs.select(struct("*").alias("row"), *_hash_and_bytes(digest))
    deduplicated = rows.groupBy("hash", "bytes").agg(
        min_by(row_without_text, sort_key).alias("row")
    )
    return deduplicated.select(
        col("row").withField("text", concat("row.text", "bytes")).alias("row")
    ).select("row.*")


def _hash_documents(docs: DataFrame, digest: DigestFunction) -> DataFrame:
    unmarked = docs.drop("keep_id", "group_size", "kept")
    return unmarked.select(struct("*").alias("row"), "doc_id", *_hash_and_bytes(digest))


def _hash_and_bytes(digest: DigestFunction) -> tuple[Column, Column]:
    text = coalesce("text", lit(""))
    return digest(text).alias("hash"), text.alias("bytes")


def _group_duplicates(hashed: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Aggregate to one row per distinct text. The grouping key includes the bytes, so colliding texts stay separate."""
    aggregates = _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"), count("*").alias(
        "group_size"
    )
    return hashed.groupBy("hash", "bytes").agg(*aggregates)
