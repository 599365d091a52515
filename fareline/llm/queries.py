"""Queries that run the corpus operators with standard settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, sha2, size

from fareline.llm import tables
from fareline.llm.conflict_packing import pack_documents
from fareline.llm.decontamination import mark_contamination
from fareline.llm.exact_dedup import mark_exact_duplicates
from fareline.llm.language_id import fit_language_model, identify_languages
from fareline.llm.line_dedup import drop_repeated_lines
from fareline.llm.quality import fit_quality_model, score_quality
from fareline.llm.simhash import find_near_duplicate_groups
from fareline.llm.token_matrices import pack_token_ids, read_matrices, write_matrices
from fareline.llm.tokenizer import Tokenizer
from fareline.llm.url_filter import Rule, filter_urls, fit_url_model, label_by_terms
from fareline.session import make_work_path

# Static allow and block rules for crawled hosts and paths.
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Words that mark a URL as gambling, adult content, piracy, spam or advertising.
BLOCKED_TERMS = tuple(
    "bet bets casino poker slots adult escort porn xxx torrent warez pills viagra spam ads".split()
)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using the static rules, falling back to a model trained to detect unwanted URLs."""
    pages = tables.read_pages(spark, data_dir).select("page_id", "url")
    classified = filter_urls(
        pages, fit_url_model(label_by_terms(pages, BLOCKED_TERMS)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the quality threshold."""
    docs = tables.read_documents(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality_score", "keep"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the largest id in each group as kept."""
    docs = tables.read_documents(spark, data_dir).withColumn(
        "text_sha256", sha2(coalesce("text", lit("")), 256)
    )
    return mark_exact_duplicates(docs, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to bins so that no bin contains the same source or text twice."""
    return pack_documents(tables.read_documents(spark, data_dir), Tokenizer())


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training to measure accuracy."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = tables.read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(tables.read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and matching benchmark items."""
    marked = mark_contamination(
        tables.read_documents(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )
    return marked.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_matches"),
        "matches",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line passages that already occur earlier in the corpus from each document."""
    cleaned = drop_repeated_lines(
        tables.read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token id matrices to a new directory on shared storage, and read them back."""
    path = make_work_path(spark, "token_matrices")
    write_matrices(
        pack_token_ids(tables.read_documents(spark, data_dir), Tokenizer()), path
    )
    return read_matrices(spark, path)
