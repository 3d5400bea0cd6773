"""Test quality metrics against a brute-force reference, plus filter policies and rule ablations."""

import random
import re
from collections import Counter

import pytest

from staymart.llm import queries, sql
from staymart.llm import quality_rules as rules
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic texts, most deliberately corrupted, mapped to the rules each one should fail.
CASES = {
    generate_text(1): "",
    generate_text(2, 20): "",
    generate_text(2, 19): "too_short",
    f"{generate_text(3, 15)} {generate_text(4, 70)} {generate_text(3, 15)}": "",
    f"{generate_text(3, 15)} {generate_text(4, 69)} {generate_text(3, 15)}": "repeated_passages",
    generate_text(5).replace(" ", "## "): "symbols",
    generate_text(6).replace(" ", " 42 "): "few_letters",
    generate_text(7).upper(): "shouting",
    generate_text(8).replace("a", "a" * 40): "odd_word_length",
    " ".join(
        random.Random(9).choices("red tan blue grey pink".split(), k=60)
    ): "tiny_vocabulary",
    "\n".join(
        f"{generate_text(n, 5)}\nsubscribe here today" for n in range(9)
    ): "duplicate_line_text",
}


def compute_quality_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return rules.build_ledger(create_documents_df(spark, CASES))


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments, weights = ["a ", "b ", "#\n", "a\r\n", " \n"], [12, 6, 1, 1, 1]
    random_texts = ["".join(rng.choices(fragments, weights, k=n)) for n in range(150)]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*random_texts, "a " * 8, "a " * 9, "so long " * 100_000], 200),
    ]
    metrics_df = rules.build_ledger(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    base_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert_same_rows(
        metrics_df.select(base_columns),
        [(row[0], *compute_quality_metrics(row[1])) for row in rows],
    )


def test_each_case_fails_expected_rules(ledger):
    verdicts_df = rules.apply_policy(ledger).select("doc_id", "failed_rules", "kept")
    assert_same_rows(
        verdicts_df,
        [
            (n, failed_rules, not failed_rules)
            for n, failed_rules in enumerate(CASES.values())
        ],
    )


def test_filter_returns_passing_rows_unchanged(spark):
    rows = [*make_edge_case_rows(), *enumerate(CASES, 200)]
    passing_rows = [
        row for row in rows if len(row[1] or "") > 90 and not CASES.get(row[1])
    ]
    filtered_df = rules.filter_documents(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_same_table(
        filtered_df, with_conflicting_columns(create_documents_df(spark, passing_rows))
    )


def test_ablations_match_toggling_each_rule(spark, ledger):
    entries = collect_sorted_rows(ledger.select("failure_bits", "n_words"))
    expected = []
    for policy in rules.POLICIES:
        for rule, bit in rules.RULE_BITS.items():
            toggled_policy = rules.Policy("trial", tuple({*policy.rules} ^ {rule}))
            retained_word_counts = [
                n_words for bits, n_words in entries if not bits & toggled_policy.mask
            ]
            n_failing = sum(bool(bits & bit) for bits, _ in entries)
            expected.append(
                (
                    policy.version,
                    rule,
                    n_failing,
                    len(retained_word_counts),
                    sum(retained_word_counts),
                )
            )
    assert_same_rows(
        rules.ablate_rules(ledger).drop("enforced", "kept", "implied_bits"), expected
    )
    assert rules.ablate_rules(
        rules.build_ledger(create_documents_df(spark, []))
    ).isEmpty()


def test_metrics_are_computed_once_without_udfs_or_shuffle(spark, small_dir):
    docs_df = queries.read_corpus_table(spark, small_dir, "documents")
    verdicts_df = rules.apply_policy(rules.build_ledger(docs_df))
    for filtered_df in (verdicts_df.filter("kept"), rules.filter_documents(docs_df)):
        plan = get_physical_plan(filtered_df)
        assert plan.count(r"\S+") == 1 and not re.search(
            "Python|Arrow|hashpartitioning", plan
        )


def test_quality_query_matches_reference_sql_and_labels(spark, data_dir):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    expected = run_sql(sql.BASE_QUALITY_MEASUREMENTS, data_dir)
    assert_same_table(verdicts_df.select(expected.column_names), expected)
    labelled_df = verdicts_df.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    base_passing_rows = labelled_df.filter("NOT base_failed").collect()
    assert sum(row.kept == row.quality for row in base_passing_rows) >= 0.99 * len(
        base_passing_rows
    )
