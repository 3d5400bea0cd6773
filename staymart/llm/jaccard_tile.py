"""Exact similarity join within a single tile, using set-relation skipping.

Follows Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join"
(2017). Index-level skipping splits each posting list into blocks by set size and sorts them by
position, so a block is scanned only while a match is still possible. Answer-level skipping
intersects only one of several similar sets, the pivot, with the candidates; overlaps for the others
are computed incrementally from the few tokens in which they differ from the pivot.

All sets use the same global token order. Tokens unique to one set would sort first and are omitted,
but they still count towards its size and offset its positions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from staymart.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
)

# Number of pending sets compared with a pivot to find those that can reuse its overlaps.
LOOKAHEAD = 256

LINK_SCHEMA = "id long, root long, links long"


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold as the fraction ``above / below``, with its derived integer bounds."""

    above: int
    below: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError(
                f"a similarity lies above 0 and at most at 1, not at {similarity}"
            )
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    def least_partner(self, size):
        """Return the minimum size of a set that can match a set of this size."""
        return -(-size * self.above // self.below)

    def least_overlap(self, size, other_size):
        """Return the minimum overlap required for sets of these sizes to match."""
        return -(-(size + other_size) * self.above // (self.above + self.below))

    def largest_partner(self, size, overlap):
        """Return the maximum size of a set that matches a set of this size at the given overlap."""
        return overlap * (self.above + self.below) // self.above - size


class TokenSets:
    """The sets in a tile, with tokens dictionary-encoded as integers starting at 0."""

    def __init__(self, tile: pa.Table):
        self.size = np.asarray(tile["size"])
        tokens, self.offsets = from_lists(tile["tokens"])
        encoded = pa.array(tokens).dictionary_encode()
        self.tokens = np.asarray(encoded.indices)
        self.universe = len(encoded.dictionary)
        self.listed = np.diff(self.offsets)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.tokens[self.offsets[row] : self.offsets[row + 1]]

    def prefixes(
        self, rows: np.ndarray, min_overlap: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        """Return the row, token and position of every prefix token for the given overlap."""
        lengths = np.maximum(self.listed[rows] - min_overlap + 1, 0)
        row = np.repeat(rows, lengths)
        offset = concat_ranges(0, lengths)
        token = self.tokens[self.offsets[row] + offset].astype(np.int64)
        return row, token, offset + self.size[row] - self.listed[row]

    def overlaps(self, rows: np.ndarray, token_mask: np.ndarray) -> np.ndarray:
        """Count the tokens in each row that are set in ``token_mask``."""
        tokens = self.tokens[concat_ranges(self.offsets[rows], self.listed[rows])]
        return row_sums(token_mask[tokens], lengths_to_offsets(self.listed[rows]))


class BlockIndex:
    """An inverted index of prefixes, with one block per token and set size, sorted by position."""

    def __init__(self, sets: TokenSets, rows: np.ndarray, threshold: Threshold):
        self.sets = sets
        self.threshold = threshold
        self.scale = sets.size.max() + 1
        sizes = sets.size[rows]
        row, token, position = sets.prefixes(
            rows, threshold.least_overlap(sizes, sizes)
        )
        self.blocks, block = np.unique(
            token * self.scale + sets.size[row], return_inverse=True
        )
        entries = block * self.scale + position
        order = np.argsort(entries)
        self.entries = entries[order]
        self.rows = row[order]

    def candidates(self, probes: np.ndarray) -> np.ndarray:
        """Return the indexed rows that could match a probing set of equal or larger size."""
        threshold = self.threshold
        row, token, position = self.sets.prefixes(
            probes, threshold.least_partner(self.sets.size[probes])
        )
        size = self.sets.size[row]
        min_size = self.sets.size[probes].min()
        tokens, token_idx = np.unique(token, return_inverse=True)
        max_sizes = np.zeros(len(tokens), np.int64)
        size_limits = np.minimum(size, threshold.largest_partner(size, size - position))
        np.maximum.at(max_sizes, token_idx, size_limits)
        blocks = self._between(
            self.blocks, tokens, threshold.least_partner(min_size), max_sizes
        )
        block_size = self.blocks[blocks] % self.scale
        # Past this position, sets have too few tokens left to match, so skip the rest of the block.
        max_position = block_size - threshold.least_overlap(
            block_size, np.maximum(block_size, min_size)
        )
        return np.flatnonzero(
            np.bincount(self.rows[self._between(self.entries, blocks, 0, max_position)])
        )

    def _between(self, keys: np.ndarray, major: np.ndarray, low, high) -> np.ndarray:
        start = np.searchsorted(keys, major * self.scale + low)
        end = np.searchsorted(keys, major * self.scale + high, "right")
        return concat_ranges(start, np.maximum(end - start, 0))


class InvertedIndex:
    """A mapping from each token to the indexed rows that contain it."""

    def __init__(self, sets: TokenSets, rows: np.ndarray):
        row, token, _ = sets.prefixes(rows, 1)
        self.rows = row[np.argsort(token)]
        self.offsets = lengths_to_offsets(np.bincount(token, minlength=sets.universe))
        self.count = len(sets.size)

    def of(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each row contains."""
        bounds = zip(self.offsets[tokens].tolist(), self.offsets[tokens + 1].tolist())
        postings = [self.rows[start:end] for start, end in bounds]
        return np.bincount(
            np.concatenate([self.rows[:0], *postings]), minlength=self.count
        )


def iter_matches(
    sets: TokenSets,
    indexed_rows: np.ndarray,
    buckets: list[np.ndarray],
    threshold: Threshold,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probing row with the preceding indexed rows that it matches.

    Rows must be sorted by size. ``buckets`` holds the probing rows, with similar rows grouped.
    """
    block_index = BlockIndex(sets, indexed_rows, threshold)
    token_index = InvertedIndex(sets, indexed_rows)
    in_pivot = np.zeros(sets.universe, bool)
    last_seen_in = np.full(sets.universe, -1)
    pending = [probes for probes in buckets if len(probes)]
    while pending:
        probes = pending.pop()
        pivot = sets[probes[0]]
        window = probes[:LOOKAHEAD]
        in_pivot[pivot] = True
        difference = (
            len(pivot) + sets.listed[window] - 2 * sets.overlaps(window, in_pivot)
        )
        is_similar = 2 * difference <= sets.listed[window]
        candidates = block_index.candidates(window[is_similar])
        pivot_overlap = sets.overlaps(candidates, in_pivot)
        for row in window[is_similar].tolist() if len(candidates) else []:
            tokens = sets[row]
            last_seen_in[tokens] = row
            added = tokens[~in_pivot[tokens]]
            removed = pivot[last_seen_in[pivot] != row]
            overlap = (
                pivot_overlap
                + (token_index.of(added) - token_index.of(removed))[candidates]
            )
            min_overlap = threshold.least_overlap(sets.size[row], sets.size[candidates])
            yield row, candidates[(overlap >= min_overlap) & (candidates < row)]
        in_pivot[pivot] = False
        if is_similar.sum() < len(probes):
            pending.append(np.concatenate([window[~is_similar], probes[LOOKAHEAD:]]))


def join_tile(tile: pa.Table, threshold: Threshold) -> pa.Table:
    """Return each matched set's component root within the tile and the total weight of its matches.

    Individual pairs are never emitted; the roots encode exactly the same connectivity.
    """
    tile = tile.sort_by([("size", "ascending"), ("id", "ascending")])
    sets = TokenSets(tile)
    ids = np.asarray(tile["id"])
    weight = np.asarray(tile["weight"])
    # Sets with the fewest unique tokens are the most central in a group and make the best pivots.
    bucket_ids = np.asarray(tile["home"])
    indexed_rows = np.flatnonzero(tile["indexed"])
    order = np.lexsort((sets.size - sets.listed, bucket_ids))
    probes = order[np.asarray(tile["probing"])[order]]
    buckets = np.split(probes, run_offsets(bucket_ids[probes])[1:-1])
    links = np.zeros(len(ids), np.int64)
    root = np.arange(len(ids))
    for row, matches in iter_matches(sets, indexed_rows, buckets, threshold):
        links[row] += weight[matches].sum()
        links[matches] += weight[row]
        if (root[matches] != root[row]).any():
            merge_mask = np.zeros(len(ids), bool)
            merge_mask[root[matches]] = merge_mask[root[row]] = True
            root[merge_mask[root]] = merge_mask.argmax()
    has_links = links > 0
    return pa.table(
        {"id": ids[has_links], "root": ids[root[has_links]], "links": links[has_links]}
    )
