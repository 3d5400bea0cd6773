"""Alignment and n-gram overlap checks for short word sequences."""

from collections.abc import Sequence


def lcs_length(pattern: Sequence, text: Sequence) -> int:
    """Return the longest common subsequence length, using the Allison-Dix bit-vector algorithm."""
    position_masks: dict = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = 0
    for mask in filter(None, map(position_masks.get, text)):
        combined = mask | row
        row = combined & ~(combined - (row << 1 | 1))
    return row.bit_count()


def has_common_ngram(pattern: Sequence, text: Sequence, n: int) -> bool:
    """Return whether the two sequences share a word n-gram. Always false when ``n`` is 0."""

    def iter_ngrams(words: Sequence):
        return zip(*(words[start:] for start in range(n)))

    return not set(iter_ngrams(pattern)).isdisjoint(iter_ngrams(text))
