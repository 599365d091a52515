"""Small synthetic corpora and shared test assertions."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fareline.llm.tables import DOCUMENTS_SCHEMA

_SYLLABLES = "ba ke lo mi nu ra se ti vo zu an el or um sch tion é ñ".split()
_FUNCTION_WORDS = "the of and to in is a".split()

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row doc hash bytes count salt salts first start starts lines removed n_lines label members fingerprint bucket "
    "keep_id kept group_size matches contaminated secrets score lang_pred votes luck draws keep quality_score cluster "
    "n_tokens shard repeat host path rule verdict blocked with.dot"
).split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of pseudo-words, with a line break every few sentences."""
    rng = random.Random(seed)
    sentences = []
    remaining = n_words
    while remaining:
        length = min(remaining, rng.randint(5, 14))
        words = [
            (
                rng.choice(_FUNCTION_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=3))
            )
            for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + "." + rng.choice("  \n"))
        remaining -= length
    return "".join(sentences).rstrip()


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 2
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(partitions)


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate IDs and duplicate rows."""
    return [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \t\n\n\n\n", "de", None),
        (4, prose(4), "en", "web"),
        (4, prose(4), "en", "web"),
        (4, prose(5), "de", "books"),
        (None, prose(6), "en", "web"),
        (None, prose(4), None, "web"),
        (-7, "😀 \x00 ǅ İ 12", "en", "web"),
        (8, prose(8, 40_000), "en", "books"),
        (9, "x" * 50_000, "de", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def assert_keeps_other_columns(
    result: DataFrame, output_columns: Sequence[str]
) -> None:
    """Assert that each conflicting column appears once and that only those in ``output_columns`` are overwritten."""
    assert len(set(result.columns)) == len(result.columns)
    row = result.first()
    assert {name for name in CONFLICTING_COLUMN_NAMES if row[name] != "mine"} == set(
        output_columns
    ) & set(CONFLICTING_COLUMN_NAMES)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=repr)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark", "labels"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create(table)
    return connection


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
