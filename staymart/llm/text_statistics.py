"""Text statistics for the quality rules and classifier, computed as a single Spark expression.

All computation is per row, so no shuffle is needed, and a text of n words takes O(n log n) time.
Words are split on ASCII whitespace, which is what ``\\s`` matches in Java.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from staymart.llm.frames import let

# Word n-gram length for repetition detection. An n-gram is repeated if it occurs at least twice.
WINDOW_WORDS = 8

# Statistics computed by counting regex matches.
PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_sentence_marks": r"[.!?]",
    "n_capital_runs": r"\p{Lu}{2,}+",
}


def measure_text(text: Column) -> Column:
    """Return a struct of counts, all of type long, for a non-null text.

    Fields: ``n_words``, ``word_chars`` (code points in words), ``n_distinct_words``,
    ``n_letterless_words``, ``n_repeat_words`` (words in a repeated 8-gram, including its first
    occurrence), ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line),
    ``dup_line_chars`` (characters in those duplicates), and a match count for each of ``PATTERNS``.
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        distinct_lines = array_distinct(lines)
        counts = {
            "n_words": size(words),
            "word_chars": _count_chars(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_letterless_words": size(
                F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(distinct_lines),
            "dup_line_chars": _count_chars(lines) - _count_chars(distinct_lines),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in PATTERNS.items()
            },
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def split_and_count(text: Column) -> Column:
        words = regexp_extract_all(text, lit(r"\S+"), 0)
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        return let(
            words,
            lambda words: let(lines, lambda lines: build_counts(text, words, lines)),
        )

    return let(text, split_and_count)


def compute_ratios(counts: Column) -> dict[str, Column]:
    """Compute length-normalised ratios from the text counts, treating 0/0 as 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "word_length": ratio("word_chars", "n_words"),
        "distinct_words": ratio("n_distinct_words", "n_words"),
        "letterless_words": ratio("n_letterless_words", "n_words"),
        "repeated_words": ratio("n_repeat_words", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "marks_per_word": ratio("n_sentence_marks", "n_words"),
        "capitals_per_word": ratio("n_capital_runs", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "duplicate_lines": ratio("n_dup_lines", "n_lines"),
        "duplicate_line_chars": ratio("dup_line_chars", "word_chars"),
    }


def _count_chars(texts: Column) -> Column:
    return F.length(array_join(texts, ""))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. A hash check lets most texts skip the exact comparison."""
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)

    def count_distinct_windows(hashes: Column) -> Column:
        windows = transform(
            starts, lambda pos: xxhash64(F.slice(hashes, pos, WINDOW_WORDS))
        )
        return size(array_distinct(windows))

    def build_window(pos: Column) -> Column:
        ngram = array_join(F.slice(words, pos, WINDOW_WORDS), " ")
        return struct(ngram.alias("words"), pos.alias("at"))

    n_distinct = let(
        transform(words, lambda word: xxhash64(word)), count_distinct_windows
    )
    repeat_starts = let(
        sort_array(transform(starts, build_window)), _duplicate_window_starts
    )
    no_repeats = (size(words) <= WINDOW_WORDS) | (
        n_distinct == size(words) - WINDOW_WORDS + 1
    )
    return when(no_repeats, 0).otherwise(
        let(sort_array(repeat_starts), _count_covered_words)
    )


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, idx: Column) -> Column:
        prev_words, next_words = (
            get(windows, idx + offset)["words"] for offset in (-1, 1)
        )
        return window["words"].eqNullSafe(prev_words) | window["words"].eqNullSafe(
            next_words
        )

    return F.filter(windows, is_duplicate)["at"]


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the sorted ``starts``, counting overlaps once."""
    lengths = transform(
        starts, lambda pos, i: least(get(starts, i + 1) - pos, lit(WINDOW_WORDS))
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
