"""Quality rules evaluated into a ledger of failure bitmasks, using only native Spark expressions.

Every rule is evaluated once per document, and its result is stored as one bit alongside the text
statistics. A policy is a mask over those bits. Changing the policy or running a rule ablation
therefore reads only the small ledger, never the texts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
)

from staymart.llm.frames import let, sanitize_text, with_struct_fields
from staymart.llm.text_statistics import measure_text, compute_ratios
from staymart.operators.sizes import ensure_parallelism

# Failure predicates over a text's counts and ratios. A rule's position determines its bit, which
# stored ledgers rely on: append new or changed rules at the end instead of editing existing ones.
RULES: dict[str, Callable[[Column, dict[str, Column]], Column]] = {
    "too_short": lambda counts, _: counts["n_words"] < 20,
    "repeated_passages": lambda counts, _: 100 * counts["n_repeat_words"]
    > 30 * counts["n_words"],
    "symbols": lambda _, ratios: ratios["symbols_per_word"] > 0.1,
    "few_letters": lambda _, ratios: ratios["letterless_words"] > 0.3,
    "shouting": lambda _, ratios: ratios["capitals_per_word"] > 0.3,
    "odd_word_length": lambda _, ratios: ~ratios["word_length"].between(2.5, 12),
    "tiny_vocabulary": lambda counts, _: counts["n_distinct_words"] ** 2
    < 4 * counts["n_words"],
    "duplicate_lines": lambda _, ratios: ratios["duplicate_lines"] > 0.3,
    "duplicate_line_text": lambda _, ratios: ratios["duplicate_line_chars"] > 0.3,
    "no_sentence": lambda counts, _: counts["n_sentence_marks"] == 0,
    "under_fifty_words": lambda counts, _: counts["n_words"] < 50,
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum({RULE_BITS[rule] for rule in self.rules})

    def failures(self, bits: Column) -> Column:
        """Return the failure bits of the rules that this policy enforces."""
        return bits.bitwiseAND(self.mask)


BASE = Policy("base-1", ("too_short", "repeated_passages"))
STANDARD = Policy(
    "standard-1",
    (
        *BASE.rules,
        *("symbols", "few_letters", "shouting", "odd_word_length"),
        *("tiny_vocabulary", "duplicate_line_text"),
    ),
)
STRICT = Policy(
    "strict-1", (*STANDARD.rules, "duplicate_lines", "no_sentence", "under_fifty_words")
)
POLICIES = (BASE, STANDARD, STRICT)


def evaluate_rules(text: Column) -> Column:
    """Return a struct of text statistics and ``failure_bits``. The text must not be null."""

    def add_failure_bits(counts: Column) -> Column:
        ratios = compute_ratios(counts)
        bits = [
            predicate(counts, ratios).cast("long") * RULE_BITS[name]
            for name, predicate in RULES.items()
        ]
        return counts.withField("failure_bits", reduce(Column.bitwiseOR, bits))

    return let(measure_text(text), add_failure_bits)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Replace each document's ``text`` with its statistics and ``failure_bits``.

    A null or empty text has all-zero statistics and fails as too short. Each row is evaluated
    independently on its full text, so duplicates, null ids and other columns pass through; existing
    output columns are replaced. A value exactly at a rule's threshold passes.
    """
    return with_struct_fields(
        ensure_parallelism(docs), evaluate_rules(sanitize_text())
    ).drop("text")


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag and the ``failed_rules`` to each row."""
    failures = policy.failures(col("failure_bits"))
    failed_rules = (
        when(failures.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items()
    )
    result = struct(
        (failures == 0).alias("kept"),
        lit(policy.version).alias("policy"),
        concat_ws(",", *failed_rules).alias("failed_rules"),
    )
    return with_struct_fields(ledger, result)


def filter_documents(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged. Null texts are dropped."""
    return ensure_parallelism(docs).filter(
        policy.failures(evaluate_rules(sanitize_text())["failure_bits"]) == 0
    )


def ablate_rules(ledger: DataFrame, policies: Sequence[Policy] = POLICIES) -> DataFrame:
    """Measure each rule's impact under each policy, using counts aggregated by failure bitmask.

    Returns one row per ``policy`` and ``rule``: whether it is ``enforced``, the number of documents
    ``failing`` it, the number ``kept`` by the policy, and the documents and words kept if the rule
    were toggled (removed if enforced, added otherwise). ``implied_bits`` marks the rules that fail
    whenever this one does. An empty ledger returns no rows.
    """
    bits = col("failure_bits")
    bitmask_counts = ledger.groupBy(bits).agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            lit(rule in policy.rules).alias("enforced"),
            (bits.bitwiseAND(bit) != 0).alias("fails"),
            (policy.failures(bits) == 0).alias("passes"),
            (bits.bitwiseAND(policy.mask ^ bit) == 0).alias("would_pass"),
        )
        for policy in policies
        for rule, bit in RULE_BITS.items()
    ]

    def sum_if(value_col: str, condition_col: str) -> Column:
        return F.sum(when(col(condition_col), col(value_col)).otherwise(0))

    return (
        bitmask_counts.select("*", inline(array(*ablations)))
        .groupBy("policy", "rule", "enforced")
        .agg(
            sum_if("docs", "fails").alias("failing"),
            sum_if("docs", "passes").alias("kept"),
            sum_if("docs", "would_pass").alias("kept_if_toggled"),
            sum_if("words", "would_pass").alias("words_if_toggled"),
            bit_and(when(col("fails"), bits)).alias("implied_bits"),
        )
    )
