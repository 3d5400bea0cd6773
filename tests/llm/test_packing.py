"""Test that token IDs match the tokenizers library and sequence packing round-trips exactly."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from staymart.llm import queries
from staymart.llm.packing import assemble_sequences, pack_best_fit, pack_pieces
from staymart.llm.pretokens import tokenizer_file
from staymart.llm.token_ids import Encoder, tokenize_and_split
from tests.brute_force import read_rows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.samples import create_df

TEXT_FRAGMENTS = [
    *" \n\t\r.,!'<|\x1c\x85\u00a0\u2003\u3000",
    "a",
    "Be",
    "'s",
    "é",
    "7",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file(queries.PACKING_VOCABULARY)


@pytest.fixture(scope="module")
def encoder(path) -> Encoder:
    return Encoder(path)


@pytest.fixture(scope="module")
def library_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def compute_expected_chunks(rows, encode, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text, *_ in rows:
        ids = np.array([*encode(text), 0], "<u4")
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return chunks


def count_gapless_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    placements = collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    )
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        *map(library_ids, texts)
    ]


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    fallback_encoder = Encoder(tokenizer_file("word_bpe_49k.json"))
    expected = fallback_encoder.tokenizer.encode(
        EDGE_CASE_TEXTS[-1], add_special_tokens=False
    ).ids
    assert (
        not fallback_encoder.wordwise
        and fallback_encoder.encode(pa.array(EDGE_CASE_TEXTS[-1:]))[0].tolist()
        == expected
    )


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_enough_capacity(lengths):
    bin_loads = defaultdict(int)
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, 20)):
        assert (
            offset
            == bin_loads[bin_id]
            == max(n for n in bin_loads.values() if n + length <= 20)
        )
        bin_loads[bin_id] += length


def test_edge_case_rows_round_trip_through_packing(spark, path, library_ids):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    chunks_df = tokenize_and_split(docs_df, path, capacity=64).withColumns(
        {"item": lit(1), "offset": lit(-1)}
    )
    packed_df = pack_pieces(chunks_df, capacity=64, group_items=300)
    expected = compute_expected_chunks(make_edge_case_rows(), library_ids, 64)
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )

    sequences = assemble_sequences(packed_df).collect()
    restored = []
    assert len(sequences) == count_gapless_sequences(packed_df, 64)
    for _, length, ids, chunks in sequences:
        for chunk, end in zip(
            chunks, [*(next_chunk.offset for next_chunk in chunks[1:]), length]
        ):
            restored.append(
                (chunk.doc_id, chunk.piece, bytes(ids[4 * chunk.offset : 4 * end]))
            )
    assert_same_rows(
        restored,
        [(doc_id, chunk_index, ids) for doc_id, chunk_index, *_, ids in expected],
    )


def test_merges_partially_filled_bins_across_groups(spark):
    lengths = [random.Random(n).randint(1, 12) for n in range(600)]
    packed_df = pack_pieces(
        create_df(spark, "length long", zip(lengths)), capacity=500, group_items=20
    )
    assert count_gapless_sequences(packed_df, 500) <= math.ceil(sum(lengths) / 500) + 2


def test_unmergeable_bins_are_not_shuffled_into_one_group(spark):
    packed_df = pack_pieces(
        spark.range(300).withColumn("length", lit(6)), 10, group_items=20
    )
    assert count_gapless_sequences(packed_df, 10) == 300


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(create_df(spark, "length long", [(length,)]), capacity=10)


def test_packing_query_wastes_under_one_percent_of_capacity(
    spark, data_dir, library_ids
):
    packed_df = queries.packed_pieces(spark, data_dir)
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in compute_expected_chunks(rows, library_ids, 2048)
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        count_gapless_sequences(packed_df, 2048)
        < 1.01 * sum(row[3] for row in expected) / 2048
    )
