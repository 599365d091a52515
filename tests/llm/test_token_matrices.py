import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fareline.llm import queries, token_matrices
from fareline.llm.tokenizer import DEFAULT_VOCABULARY, SPLIT_PATTERN, Tokenizer
from tests.llm import corpus

TEXT_FRAGMENTS = [*"  \n\t\xa0\u2003\x85\x1c.1é😀<>", "the", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer()


@pytest.fixture(scope="module")
def whole_text_encoding() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_per_word_encoding_matches_whole_text_encoding(
    tokenizer, whole_text_encoding, texts
):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [whole_text_encoding.encode_ordinary(text) for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets)[1:-1]] == expected


@given(st.lists(st.integers(1, 16), min_size=1, max_size=50))
def test_best_fit_decreasing_matches_linear_scan(sizes):
    rows, offsets = token_matrices.best_fit_decreasing(np.array(sizes), 16)
    used_by_row: dict[int, int] = {}
    for segment in sorted(range(len(sizes)), key=lambda segment: -sizes[segment]):
        best_fit_offset = max(
            (n for n in used_by_row.values() if n + sizes[segment] <= 16), default=0
        )
        assert offsets[segment] == best_fit_offset == used_by_row.get(rows[segment], 0)
        used_by_row[rows[segment]] = best_fit_offset + sizes[segment]


def test_packed_token_ids_have_minimal_padding_and_round_trip(
    spark, small_dir, tokenizer
):
    packed_df = queries.packed_token_ids(spark, small_dir)
    table = packed_df.toArrow()
    ids = token_matrices.decode_matrix(
        table["input_ids"].combine_chunks(), tokenizer.dtype
    )
    assert (
        ids.shape == (table.num_rows, 2048)
        and table["n_tokens"].to_numpy().sum() >= 0.98 * ids.size
    )
    texts = (
        corpus.connect_duckdb(small_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    assert corpus.collect_sorted(
        token_matrices.unpack_documents(packed_df, tokenizer)
    ) == sorted(texts, key=repr)


def test_edge_case_rows_pack_consistently_and_round_trip(spark, tokenizer):
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, corpus.make_edge_case_rows())
    )
    packed_df = token_matrices.pack_token_ids(
        docs, tokenizer, sequence_length=512, matrix_tokens=1000
    )
    assert "Exchange" not in corpus.get_executed_plan(packed_df)
    rows = packed_df.collect()
    assert len({row.matrix_id for row in rows}) > 2 and len(
        {row[:2] for row in rows}
    ) == len(rows)
    for row in rows:
        ids = np.frombuffer(row.input_ids, "<u2")
        positions = np.frombuffer(row.position_ids, "<u2")
        expected_positions = [
            position for length in np.diff(row.cu_seqlens) for position in range(length)
        ]
        assert (
            positions.tolist() == expected_positions + [0] * (512 - row.n_tokens)
            and len(ids) == 512
        )
        assert (ids[row.n_tokens :] == tokenizer.end_of_text).all()
        is_split = ids[np.array(row.cu_seqlens[1:]) - 1] != tokenizer.end_of_text
        assert row.cu_seqlens == [0, 512] or not is_split.any()
    expected = [
        (doc_id, text or "") for doc_id, text, *_ in corpus.make_edge_case_rows()
    ]
    assert corpus.collect_sorted(
        token_matrices.unpack_documents(packed_df, tokenizer)
    ) == sorted(expected, key=repr)


def test_empty_input_writes_empty_dataset(spark, tokenizer, tmp_path):
    packed_df = token_matrices.pack_token_ids(corpus.numbered(spark, []), tokenizer)
    token_matrices.write_matrices(packed_df, f"{tmp_path}/ids")
    assert token_matrices.read_matrices(spark, f"{tmp_path}/ids").isEmpty()
