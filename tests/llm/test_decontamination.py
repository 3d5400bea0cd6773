"""Test injected leaks, and the latent space against an exact SVD. Benchmark items are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from staymart.llm import latent, queries
from staymart.llm.alignment import lcs_length
from staymart.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.brute_force import read_rows
from tests.compare import assert_same_rows, assert_same_table, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import create_df

BENCHMARK_SCHEMA = "item_id long, text string"


def make_benchmark_text(item_id: int) -> str:
    return generate_text(5_000 + item_id, 15 + item_id % 45)


def embed_in_random_text(text: str, seed: int) -> str:
    return f"{generate_text(seed, seed % 70)} {text} {generate_text(-seed - 9_000, seed % 50)}"


@given(st.text("abc", max_size=70), st.text("abcd", max_size=70))
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [0]
        for n, text_char in enumerate(text):
            row.append(
                prev_row[n] + 1
                if pattern_char == text_char
                else max(prev_row[n + 1], row[-1])
            )
    assert lcs_length(pattern, text) == row[-1]


def test_latent_space_matches_exact_svd(spark, monkeypatch):
    monkeypatch.setattr(latent, "BYTES_PER_SUM", 1_000)
    monkeypatch.setattr(latent, "FAN_IN", 3)
    texts = [
        replace_random_words(generate_text(n % 4, 32), 4, n)
        + " "
        + generate_text(50 + n, n % 9)
        for n in range(120)
    ]
    word_hashes, offsets = latent.hash_normalized_words(pa.array(texts))
    passages, _ = latent.to_padded_matrix(
        latent.to_term_ids(word_hashes), offsets, latent.PASSAGE_WORDS
    )
    terms = np.unique(passages)[1:]
    term_matrix = (passages[:, :, None] == terms).any(axis=1)
    idf = 1 + np.log((len(term_matrix) + 1) / (term_matrix.sum(axis=0) + 1))
    _, singular_values, vt = np.linalg.svd(
        latent.normalize_rows(term_matrix * idf) / len(term_matrix) ** 0.5
    )

    stored_terms = latent.materialize_terms(
        create_documents_df(spark, texts).repartition(5), col("text")
    )
    space = latent.fit_latent_space([(stored_terms, 1.0)], rank=16, power_iterations=2)
    assert space.singular_values[:4] == pytest.approx(singular_values[:4], rel=1e-3)
    fitted_vectors = space.term_vectors[terms, :4] / idf[:, None]
    assert np.linalg.norm(vt[:4] @ fitted_vectors, axis=0) == pytest.approx(1, abs=1e-3)


def test_detects_copies_and_paraphrases_with_more_items_than_dimensions(spark):
    def make_leaked_text(item_id: int) -> str:
        text = make_benchmark_text(item_id)
        paraphrase = replace_random_words(text, len(text.split()) // 6, item_id)
        return [text, text.upper().replace(" ", " — "), paraphrase][item_id % 3]

    contaminated_rows = [
        (n, embed_in_random_text(make_leaked_text(n), n)) for n in range(150)
    ]
    short_quote_rows = [
        (
            1_000 + n,
            embed_in_random_text(" ".join(make_benchmark_text(n).split()[-6:]), n),
        )
        for n in range(100)
    ]
    docs = create_documents_df(
        spark,
        [
            *contaminated_rows,
            *short_quote_rows,
            *((2_000 + n, generate_text(n, 300)) for n in range(100)),
        ],
    )
    benchmark = create_df(
        spark, BENCHMARK_SCHEMA, [(n, make_benchmark_text(n)) for n in range(1_000)]
    )
    leaks = find_leaks(docs, benchmark, block_bytes=400_000)
    assert_same_rows(leaks.select("doc_id", "item_id"), [(n, n) for n in range(150)])


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = generate_text(1, 30)
    paraphrase = replace_random_words(question, 14, seed=1)
    docs = create_documents_df(
        spark, [f"{paraphrase} So: forty-two!", f"{paraphrase} So: seven.", "forty two"]
    )
    benchmark = create_df(
        spark, f"{BENCHMARK_SCHEMA}, answer string", [(9, question, "Forty two")]
    )
    leaks = find_leaks(docs, benchmark, answer="answer")
    assert collect_sorted_rows(leaks.select("doc_id", "item_id", "answer_found")) == [
        (0, 9, True)
    ]


def test_detects_quote_at_any_offset_in_long_item(spark):
    words = generate_text(7, 128).split()
    quotes = [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    quotes.append(embed_in_random_text(" ".join(words[52:76]), 40))
    too_short = " ".join(words[58:70])
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(9, " ".join(words))])
    leaks = find_leaks(create_documents_df(spark, [*quotes, too_short]), benchmark)
    assert_same_rows(
        leaks.select("doc_id", "item_id"), [(n, 9) for n in range(len(quotes))]
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark, as_if_large):
    long_item = generate_text(7, 500)
    items = [
        (1, make_benchmark_text(1)),
        (1, make_benchmark_text(1)),
        (2, make_benchmark_text(1)),
        (None, long_item),
        (3, None),
        (4, "?!"),
    ]
    contaminated_rows = [
        *[(300, f"{generate_text(8, 20_000)} {make_benchmark_text(1)}")] * 2,
        (None, make_benchmark_text(1)),
        (102, embed_in_random_text(" ".join(long_item.split()[200:290]), 3)),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*make_edge_case_rows(), *contaminated_rows])
    )
    leaks = find_leaks(docs, create_df(spark, BENCHMARK_SCHEMA, items))
    flags = flag_contaminated(docs, leaks).select(
        "doc_id", "contaminated", "n_items", "item_id"
    )
    expected = [*[(300, True, 2, 1)] * 2, (None, True, 2, 1), (102, True, 1, None)]
    assert_same_rows(
        flags, [*((row[0], False, 0, None) for row in make_edge_case_rows()), *expected]
    )
    clean_docs = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    assert_same_table(drop_contaminated(docs, leaks), clean_docs)


def test_empty_benchmark_returns_no_leaks(spark):
    assert find_leaks(
        create_documents_df(spark, [generate_text(1)]),
        create_df(spark, BENCHMARK_SCHEMA, []),
    ).isEmpty()


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    items = [normalize(row["text"]) for row in read_rows(data_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    flags = queries.benchmark_contamination(spark, data_dir)
    assert_same_rows(flags.select("doc_id", "contaminated"), expected)
