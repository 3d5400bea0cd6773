"""Pre-tokenisation and result caching, so that each distinct word is tokenised only once."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymart.llm.arrays import to_binary

# Cache size per worker. Frequent pre-tokens appear early, so the first entries are the most useful.
MEMO_ENTRIES = 500_000


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_pretokens(
    data: np.ndarray, text_offsets: np.ndarray, split_before: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Split the texts in ``data`` into pre-tokens before each byte flagged in ``split_before``.

    Returns the distinct pre-tokens, each occurrence's index into them, and the per-text offsets.
    """
    is_boundary = np.append(split_before, True)
    is_boundary[text_offsets] = True
    pretoken_offsets = np.flatnonzero(is_boundary)
    encoded = to_binary(data, pretoken_offsets).dictionary_encode()
    return (
        encoded.dictionary,
        np.asarray(encoded.indices),
        np.searchsorted(pretoken_offsets, text_offsets),
    )


class BatchCache:
    """Caches the results of a function that maps an array of distinct values to another array."""

    def __init__(self):
        self.known = self.results = None

    def apply(
        self, compute: Callable[[pa.Array], pa.Array], values: pa.Array
    ) -> pa.Array:
        if self.known is None:
            self.known, self.results = values, compute(values)
            return self.results
        indices = np.array(pc.index_in(values, self.known).fill_null(-1))
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self.known) + np.arange(len(misses))
        results = pa.concat_arrays([self.results, compute(values.take(misses))])
        if len(self.known) < MEMO_ENTRIES:
            self.known, self.results = (
                pa.concat_arrays([self.known, values.take(misses)]),
                results,
            )
        return results.take(indices)
