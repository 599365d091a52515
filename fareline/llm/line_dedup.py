"""Corpus-wide deduplication of repeated passages using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from fareline.llm.identity import document_key
from fareline.operators.columns import with_pushdown_barrier
from fareline.operators.joins import salted_join, with_group_aggregates
from fareline.session import checkpoint

WINDOW_LINES = 3


def drop_repeated_lines(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Remove the lines covered by duplicate windows from ``text``, preserving every row of ``docs``.

    A window is ``window_size`` consecutive lines, split on LF and compared by 128-bit hash without normalisation. Its
    first occurrence is the one with the smallest ``doc_id`` (nulls last), then the earliest line. All other occurrences
    are removed, even within the same document or overlapping the first. Whitespace-only windows are ignored.

    Adds or replaces ``n_lines`` (before removal), ``n_removed`` and ``removed``, the merged ranges of removed lines
    (zero-based, end-exclusive). Texts shorter than a window are unchanged. Null stays null, and null and empty texts
    have zero lines. Rows with the same id and text are treated as one document and get the same result; different
    texts with the same id are ordered by hash. Empty input produces empty output.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one line")
    rows = docs.drop("n_lines", "n_removed", "removed").select(
        struct("*").alias("row"), document_key().alias("doc")
    )
    rows = salted_join(rows, _find_duplicate_window_starts(docs, window_size), "doc")
    rows = with_pushdown_barrier(
        rows,
        lines=_split_lines(col("row.text")),
        removed=_merge_line_ranges(col("starts"), window_size),
    )
    text = when(isnull("starts"), col("row.text")).otherwise(
        _remove_line_ranges(col("lines"), col("removed"))
    )
    return rows.withColumn("row", col("row").withField("text", text)).select(
        "row.*",
        size("lines").cast("long").alias("n_lines"),
        aggregate(
            "removed",
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_removed"),
        "removed",
    )


def _find_duplicate_window_starts(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the sorted start lines of duplicate windows per document, omitting documents that have none."""
    lines = with_pushdown_barrier(
        docs.select("doc_id", "text"),
        doc=document_key(),
        lines=_split_lines(col("text")),
    )

    def window_hash(start: Column) -> Column:
        passage = concat_ws(
            "\n", *(get("lines", start + offset) for offset in range(window_size))
        )
        return when(passage.rlike(r"\S"), unhex(md5(passage)))

    last_start = size("lines") - window_size
    hashes = when(last_start >= 0, transform(sequence(lit(0), last_start), window_hash))
    windows = checkpoint(
        lines.select("doc", posexplode(hashes).alias("start", "hash")).filter(
            isnotnull("hash")
        )
    )
    position = struct("doc", "start")
    duplicates = with_group_aggregates(
        windows, "hash", ["doc", "start"], first=F.min(position)
    ).filter(position > col("first"))
    return duplicates.groupBy("doc").agg(
        sort_array(collect_set("start")).alias("starts")
    )


def _split_lines(text: Column) -> Column:
    return when(text != "", split(text, "\n")).otherwise(array())


def _merge_line_ranges(starts: Column, window_size: int) -> Column:
    """Merge adjacent or overlapping windows into line ranges. ``starts`` must be sorted."""
    first_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(starts, i - 1) + window_size)
    )
    last_starts = F.filter(
        starts,
        lambda start, i: coalesce(get(starts, i + 1) > start + window_size, lit(True)),
    )
    spans = zip_with(
        first_starts,
        last_starts,
        lambda a, b: struct(a.alias("start"), (b + window_size).alias("end")),
    )
    return coalesce(spans, array())


def _remove_line_ranges(lines: Column, removed: Column) -> Column:
    """Join the lines outside the ``removed`` ranges. Uses a mask because slicing would copy all lines once per range."""

    def build_mask(span: Column, prev_end: Column) -> Column:
        n_kept = span["start"] - prev_end
        n_removed = span["end"] - span["start"]
        return concat(
            array_repeat(lit(False), n_kept), array_repeat(lit(True), n_removed)
        )

    masks = transform(
        removed,
        lambda span, i: build_mask(span, coalesce(get(removed, i - 1)["end"], lit(0))),
    )
    kept_lines = zip_with(
        lines,
        flatten(masks),
        lambda line, is_removed: when(~is_removed.eqNullSafe(True), line),
    )
    return array_join(kept_lines, "\n")
