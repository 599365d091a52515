"""Detect documents that contain a benchmark item, either verbatim or with a few edits.

Item-sized windows starting at each word of each text are embedded with CGK random walks and hashed on sampled symbols.
Windows that collide with an item are verified by exact edit distance, so hash collisions cause no false positives.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    size,
    sort_array,
    struct,
)

from fareline.llm.benchmark_index import BenchmarkIndex
from fareline.llm.identity import document_key
from fareline.llm.tasks import map_text_batches, broadcast_model, sanitized_text
from fareline.operators.joins import salted_join
from fareline.session import checkpoint

MAX_EDIT_RATIO = 0.1
TARGET_RECALL = 0.95
BLOCK_CHARACTERS = 2_000_000

MATCHES_TYPE = (
    "array<struct<item_id: bigint, edits: bigint, start: bigint, end: bigint>>"
)
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("item_id", "edits", "start", "end"), pa.int64()))
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = MAX_EDIT_RATIO,
    target_recall: float = TARGET_RECALL,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns to ``docs``, replacing any existing columns with those names.

    Texts and ``benchmark`` items (``item_id``, ``text``) are lowercased before comparison, and each run of
    non-alphanumeric characters is collapsed to one space. An item matches a passage if their edit distance is at most
    ``max_edit_ratio`` times the item length; items under 32 characters must match exactly. Each match has the
    ``item_id``, ``edits``, and the ``start`` and ``end`` of the closest passage in code points of the original text.

    An exact copy that starts at a word boundary is always found. Copies with the maximum number of edits are found at
    the rate ``target_recall``, and copies with fewer edits at a higher rate.

    The benchmark is indexed and broadcast in blocks of at most ``block_characters`` plus one item. Each block costs
    one pass over the documents, and a single block needs no shuffle.

    Null and empty texts are never flagged, and items with no alphanumeric characters match nothing. Duplicate items
    count once, duplicate documents are preserved, and ids may be null. An empty benchmark flags nothing, and empty
    input produces empty output.
    """
    unmarked = docs.drop("contaminated", "matches")
    with_matches = _find_benchmark_matches(
        unmarked, benchmark, max_edit_ratio, target_recall, block_characters
    )
    contaminated = (size("matches") > 0).alias("contaminated")
    return with_matches.select(
        "row.*", contaminated, sort_array("matches").alias("matches")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = MAX_EDIT_RATIO,
    target_recall: float = TARGET_RECALL,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag and return the rest unchanged."""
    with_matches = _find_benchmark_matches(
        docs, benchmark, max_edit_ratio, target_recall, block_characters
    )
    return with_matches.filter(size("matches") == 0).select("row.*")


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float,
    target_recall: float,
    block_characters: int,
) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct, along with its benchmark ``matches``."""
    if not (0 <= max_edit_ratio < 1 and 0 < target_recall <= 1):
        raise ValueError(
            "The share of edits must be below 1, and the recall above 0 and at most 1"
        )
    match_columns = [
        _search_index(docs, BenchmarkIndex(block, max_edit_ratio, target_recall)).alias(
            "matches"
        )
        for block in _iter_benchmark_blocks(benchmark, block_characters)
    ]
    row = struct("*").alias("row")
    if len(match_columns) == 1:
        return docs.select(row, *match_columns)

    # Checkpoint each block's small set of matches so that only one index is loaded at a time.
    doc_key = document_key().alias("doc")
    block_matches = [
        checkpoint(docs.select(doc_key, explode(column).alias("match")))
        for column in match_columns
    ]
    matches_by_doc = (
        reduce(DataFrame.union, block_matches)
        .groupBy("doc")
        .agg(collect_set("match").alias("matches"))
    )
    joined = salted_join(docs.select(row, doc_key), matches_by_doc, "doc")
    return joined.select("row", coalesce("matches", array()).alias("matches"))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_characters: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield blocks of distinct items in sorted order, fetching one partition at a time. Yields at least one block."""
    items = benchmark.select(
        col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    block, block_size = [], 0
    for item_id, text in items.orderBy("item_id", "text").toLocalIterator():
        if block_size >= block_characters:
            yield block
            block, block_size = [], 0
        block.append((item_id, text))
        block_size += len(text) + 1
    yield block


def _search_index(docs: DataFrame, index: BenchmarkIndex) -> Column:
    broadcast_index = broadcast_model(docs.sparkSession, index)
    return map_text_batches(
        lambda texts: pa.array(
            broadcast_index.value.search(texts.to_pylist()), _MATCHES_ARROW_TYPE
        ),
        MATCHES_TYPE,
    )
