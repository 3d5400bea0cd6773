"""Find the word shingles that each document shares with at least one other document."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staymart.llm.arrays import (
    chunk_slices,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    to_lists,
)
from staymart.llm.exchange import Responses, Columns, run_exchange, estimate_word_count
from staymart.llm.frames import ROW_KEY_ARROW_TYPE, ROW_KEY_TYPE, row_key, sanitize_text
from staymart.llm.jaccard_tile import Threshold
from staymart.llm.words import SPLIT_ON_WHITESPACE, word_hashes
from staymart.operators.sizes import ensure_parallelism

# Sentinel document index for a shingle that occurs in multiple documents of the same block.
MULTIPLE_DOCS = -1


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every shingle of ``width`` words, and per-text offsets.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    words, offsets = word_hashes(texts, SPLIT_ON_WHITESPACE)
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[shift : shift - width]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return mix64(hashes[concat_ranges(starts[:-1], counts)]).view(
        np.int64
    ), lengths_to_offsets(counts)


def shared_shingles(docs: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """Return each document's ``row_key``, shingle set ``size``, ``shared`` shingles and ``family``.

    Documents in a family have the same size and shared shingles, and therefore the same matches.
    Documents sharing too few shingles to reach the threshold get a null family and an empty list.
    """
    texts = docs.select(row_key().alias("row_key"), sanitize_text().alias("text"))
    return run_exchange(
        ensure_parallelism(texts),
        _SharedShinglesExchange(width, threshold),
        estimate_word_count(docs),
    )


@dataclass(frozen=True)
class _SharedShinglesExchange:
    width: int
    threshold: Threshold

    question_columns = answer_columns = "key array<long>, holder array<short>"
    result_columns = (
        f"row_key {ROW_KEY_TYPE}, size long, shared array<long>, family binary"
    )

    def ask(self, batch: pa.RecordBatch) -> Iterator[tuple[Columns, tuple]]:
        for chunk in chunk_slices(batch["text"]):
            keys, offsets = shingle_hashes(batch["text"][chunk], self.width)
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            doc_idx = offsets_to_row_indices(offsets).astype(np.int16)[order]
            distinct = run_offsets(keys, doc_idx)[:-1]
            keys, doc_idx = keys[distinct], doc_idx[distinct]
            key_offsets = run_offsets(keys)
            starts = key_offsets[:-1]
            counts = np.diff(key_offsets)
            shared_locally = np.repeat(counts > 1, counts)
            requests = {
                "key": keys[starts],
                "holder": np.where(counts > 1, MULTIPLE_DOCS, doc_idx[starts]),
            }
            row_keys = pa.concat_arrays([batch["row_key"][chunk]]).cast(
                ROW_KEY_ARROW_TYPE
            )
            sizes = np.bincount(doc_idx, minlength=len(row_keys))
            yield requests, (
                row_keys,
                sizes,
                keys[shared_locally],
                doc_idx[shared_locally],
            )

    def answer(self, requests: Columns) -> Responses:
        order = np.argsort(requests["key"], kind="stable")
        counts = np.diff(run_offsets(requests["key"][order]))
        needs_response = np.zeros(len(order), bool)
        needs_response[order[np.repeat(counts > 1, counts)]] = True
        needs_response &= requests["holder"] != MULTIPLE_DOCS
        return {name: (values, needs_response) for name, values in requests.items()}

    def finish(self, responses: Columns, state: tuple) -> pa.Table:
        row_keys, sizes, keys, doc_idx = state
        keys = np.append(keys, responses["key"])
        doc_idx = np.append(doc_idx, responses["holder"])
        n_shared = np.bincount(doc_idx, minlength=len(sizes))
        is_candidate = (sizes > 0) & (n_shared >= self.threshold.least_partner(sizes))
        keys = keys[is_candidate[doc_idx]]
        doc_idx = doc_idx[is_candidate[doc_idx]]
        keys = keys[np.lexsort((keys, doc_idx))]
        offsets = lengths_to_offsets(n_shared * is_candidate)
        families = [None] * len(sizes)
        for row in np.flatnonzero(is_candidate):
            content = (
                sizes[row].tobytes() + keys[offsets[row] : offsets[row + 1]].tobytes()
            )
            families[row] = hashlib.blake2b(content, digest_size=16).digest()
        columns = [
            row_keys,
            sizes,
            to_lists(keys, offsets),
            pa.array(families, pa.binary()),
        ]
        return pa.table(columns, ["row_key", "size", "shared", "family"])
