"""Test token counts against the SentencePiece library."""

import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from staymart.llm import pretokens, queries
from staymart.llm.token_counts import TokenCounter, count_tokens
from tests.brute_force import read_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path() -> str:
    return pretokens.tokenizer_file(queries.COUNTING_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def agrees(path, library):
    counter = TokenCounter(path)

    def assert_counts_match(texts: list[str]) -> None:
        assert counter.count(pa.array(texts)).tolist() == [
            *map(len, library.encode(texts))
        ]

    return assert_counts_match


@given(
    st.lists(
        st.text() | st.text("ab e▁=-.\r\né旅", max_size=80), min_size=1, max_size=6
    )
)
@settings(deadline=None, max_examples=300)
def test_counts_match_for_random_texts(agrees, texts):
    agrees(texts)


def test_counts_match_for_single_and_repeated_vocabulary_pieces(agrees, library):
    pieces = [
        library.id_to_piece(piece_id) for piece_id in range(library.get_piece_size())
    ]
    agrees([piece * repeats for piece in pieces for repeats in (1, 2, 5)])


def test_counts_match_for_repeated_character_runs(agrees):
    suffixes = ("", "x", "the", "\n", "\r", "旅")
    agrees(
        [
            f"{prefix}{char * n}{suffix}"
            for char in " =a"
            for n in range(130)
            for prefix in ("", "w")
            for suffix in suffixes
        ]
    )


def test_counts_match_for_very_long_words_and_runs(agrees):
    letters = "".join(random.Random(1).choices(string.ascii_letters, k=200_000))
    agrees(
        [
            letters,
            "x" * 1_000_001,
            " " * 1_000_003 + "end",
            "ha" * 300_000,
            "旅館" * 50_000,
        ]
    )


def test_full_cache_does_not_change_counts(path, library, monkeypatch):
    monkeypatch.setattr(pretokens, "MEMO_ENTRIES", 150)
    counter = TokenCounter(path)
    texts = [generate_text(seed) for seed in range(6)]
    counts = [counter.count(pa.array([text]))[0] for text in texts]
    assert (
        counts == [*map(len, library.encode(texts))] and len(counter.memo.known) < 300
    )


def compute_expected_rows(rows, library, limit: int) -> list[tuple]:
    counted_rows = [
        (row[0], (row[1] or "").encode(), len(library.encode(row[1] or "")))
        for row in rows
    ]
    return [
        (doc_id, len(text_bytes), n_tokens, n_tokens > limit)
        for doc_id, text_bytes, n_tokens in counted_rows
    ]


def test_handles_edge_case_rows_and_token_limit_boundary(spark, path, library):
    counts_df = count_tokens(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows())),
        path,
        limit=1,
    )
    result_df = counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")
    assert_same_rows(
        result_df, compute_expected_rows(make_edge_case_rows(), library, 1)
    )
    assert count_tokens(create_documents_df(spark, []), path).isEmpty()


def test_token_counts_query_matches_sentencepiece(spark, data_dir, library):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    assert_same_rows(
        queries.token_counts(spark, data_dir),
        compute_expected_rows(rows, library, 4096),
    )
