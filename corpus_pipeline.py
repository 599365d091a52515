"""Build a training packing plan from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last return a subset of
``docs`` with every column preserved. Any column may be null, texts are never truncated, and empty input gives empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from fareline.llm import tables
from fareline.llm.conflict_packing import pack_documents
from fareline.llm.decontamination import drop_contaminated
from fareline.llm.exact_dedup import drop_exact_duplicates
from fareline.llm.quality import drop_low_quality, fit_quality_model
from fareline.llm.simhash import drop_near_duplicates
from fareline.llm.tokenizer import Tokenizer
from fareline.session import make_work_path


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter ``docs`` with a quality classifier fitted on them.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, fit_quality_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null text is treated as empty, and null ids sort last."""
    return drop_exact_duplicates(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark item from ``sf_dir``. Null texts, empty texts and clean duplicates are kept."""
    return drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into bins, splitting long ones. Empty text counts as one token; a null source fits any bin."""
    return pack_documents(docs, Tokenizer())


STAGES = [
    ("quality_classifier", quality_classifier),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = tables.read_documents(spark, sf_dir)
    work_dir = make_work_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
