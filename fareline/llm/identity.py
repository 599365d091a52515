"""The composite key that identifies a document."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnull, lit, struct, xxhash64


def document_key() -> Column:
    """Return a non-null join key that distinguishes documents even when their ids are null or duplicated.

    Keys sort by id, nulls last. Rows with the same id and text are treated as the same document.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        coalesce("doc_id", lit(0)).alias("id"),
        xxhash64("text").alias("text_hash"),
    )
