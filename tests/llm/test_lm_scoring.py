"""Test cross-entropy difference scores against pure-Python n-gram models."""

import math
import re
import string
from collections import Counter

import pytest

from staymart.llm import queries, sql
from staymart.llm.lm_scoring import cross_entropy_difference
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ESCAPED_PUNCTUATION = re.escape(string.punctuation)
TOKEN_PATTERN = re.compile(
    rf"[{ESCAPED_PUNCTUATION}]+|[^\s{ESCAPED_PUNCTUATION}]+".encode()
)
PRIOR = 20.0


def compute_expected_scores(
    rows: list[tuple], target_flags: list[bool], order: int
) -> list[tuple]:
    tokenized_docs = [
        TOKEN_PATTERN.findall((row[1] or "").encode().lower()) for row in rows
    ]
    word_counts = Counter(word for tokens in tokenized_docs for word in tokens)
    vocabulary = {word for word, count in word_counts.items() if count >= 2}
    padded_docs = [
        ["^"] * (order - 1) + [w if w in vocabulary else "?" for w in tokens]
        for tokens in tokenized_docs
    ]
    doc_ngram_counts = [
        Counter(
            ngram
            for n in range(order)
            for ngram in zip(*(tokens[k:] for k in range(n + 1)))
        )
        + Counter({(): len(tokens) - order + 1})
        for tokens in padded_docs
    ]
    target_counts = sum(
        (
            counts
            for counts, is_target in zip(doc_ngram_counts, target_flags)
            if is_target
        ),
        Counter(),
    )
    background_counts = sum(doc_ngram_counts, Counter())

    def compute_cross_entropy(
        tokens: list, model_counts: Counter, held_out_counts: Counter
    ) -> float:
        scale = target_counts[()] / model_counts[()]
        losses = []
        for end in range(order, len(tokens) + 1):
            probability = 1 / (len(vocabulary) + 1)
            for ngram in (tuple(tokens[end - n : end]) for n in range(1, order + 1)):
                count, context_count = (
                    scale * (model_counts[g] - held_out_counts[g])
                    for g in (ngram, ngram[:-1])
                )
                probability = (count + PRIOR * probability) / (context_count + PRIOR)
            losses.append(-math.log2(probability))
        return sum(losses) / max(len(losses), 1)

    scored_rows = []
    for row, is_target, tokens, counts in zip(
        rows, target_flags, padded_docs, doc_ngram_counts
    ):
        target_entropy = compute_cross_entropy(
            tokens, target_counts, counts if is_target else Counter()
        )
        background_entropy = compute_cross_entropy(tokens, background_counts, counts)
        scored_rows.append(
            (
                row[0],
                is_target,
                counts[()],
                target_entropy,
                background_entropy,
                target_entropy - background_entropy,
            )
        )
    return scored_rows


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_models(spark, order):
    rows = [
        *make_edge_case_rows(),
        *((200 + n, generate_text(n, 20 * n)) for n in range(20)),
    ]
    target_flags = [row[0] is not None and row[0] % 2 == 0 for row in rows]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).repartition(3)
    scores_df = cross_entropy_difference(
        docs_df, docs_df.filter("doc_id % 2 = 0"), order, prior=PRIOR
    )
    assert_same_rows(scores_df, compute_expected_scores(rows, target_flags, order))


def test_large_vocabulary_includes_all_repeated_words(spark):
    # Synthetic corpus: 70,000 words that each occur in two documents, plus one unique word per document.
    texts = [
        " ".join(f"w{n % 70}x{k}" for k in range(1_000)) + f" once{n}"
        for n in range(140)
    ]
    rows = list(enumerate(texts))
    docs_df = create_documents_df(spark, rows).repartition(3)
    scores_df = cross_entropy_difference(
        docs_df, docs_df.filter("doc_id % 2 = 0"), prior=PRIOR
    )
    assert_same_rows(
        scores_df, compute_expected_scores(rows, [n % 2 == 0 for n, _ in rows], order=2)
    )


def test_corpus_without_words_scores_zero(spark):
    docs_df = create_documents_df(spark, ["", None, " "])
    assert (
        collect_sorted_rows(cross_entropy_difference(docs_df, docs_df).select("score"))
        == [(0.0,)] * 3
    )


def test_scores_are_zero_when_target_is_empty(spark):
    scores_df = cross_entropy_difference(
        create_documents_df(spark, [generate_text(1), None]),
        create_documents_df(spark, []),
    )
    assert collect_sorted_rows(scores_df.select("doc_id", "score")) == [
        (0, 0.0),
        (1, 0.0),
    ]


def test_empty_input_returns_no_scores(spark):
    assert cross_entropy_difference(
        create_documents_df(spark, []), create_documents_df(spark, [""])
    ).isEmpty()


def test_rejects_non_positive_ngram_order(spark):
    with pytest.raises(ValueError, match="at least 1"):
        cross_entropy_difference(
            create_documents_df(spark, []), create_documents_df(spark, [""]), order=0
        )


def test_low_quality_documents_are_less_similar_to_target(spark, data_dir):
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    scored_rows = (
        queries.target_likeness(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    # Near-duplicates leak a document into the model, so only documents without any are truly held out.
    groups = run_sql(sql.NEAR_DUPLICATE_GROUPS, data_dir).to_pylist()
    singleton_ids = {group["doc_id"] for group in groups if not group["n_links"]}
    scored_rows = [row for row in scored_rows if row.doc_id in singleton_ids]
    good_scores, bad_scores = (
        [row.score for row in scored_rows if row.quality == label] for label in (1, 0)
    )
    assert sum(good < bad for good in good_scores for bad in bad_scores) > 0.85 * len(
        good_scores
    ) * len(bad_scores)
