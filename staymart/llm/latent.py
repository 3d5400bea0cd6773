"""Latent semantic analysis of passages, using distributed randomized SVD of their TF-IDF matrix.

The matrix A has one row per passage and one column per hashed word, and is never materialized.
Each task multiplies its own rows by a thin matrix, and only partial sums the size of that matrix
are shuffled. Follows Halko, Martinsson and Tropp, "Finding structure with randomness" (2011),
applied to the Gram matrix, which yields the right singular vectors in a single pass.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id

from staymart.llm.arrays import (
    chunk_slices,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from staymart.llm.frames import map_texts, broadcast_object
from staymart.llm.words import DROP_PUNCTUATION, word_hashes
from staymart.operators.sizes import estimated_bytes, ensure_parallelism
from staymart.scratch import materialize

# Words are hashed to term ids starting at 1; term 0 pads the last passage of a text.
NUM_TERMS = 2**15
PASSAGE_WORDS = 32

# Bytes of materialized terms aggregated per task, and number of partial sums merged per group.
BYTES_PER_SUM = 64 * 1024 * 1024
FAN_IN = 64
# Each partial sum is shuffled as this many slices, which are merged in parallel.
NUM_SLICES = 32


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, ignoring case and punctuation, and the offsets of each text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    return word_hashes(normalized, DROP_PUNCTUATION)


def to_term_ids(words: np.ndarray) -> np.ndarray:
    return (((words >> 32) * np.uint64(NUM_TERMS - 1) >> 32) + 1).astype(np.uint16)


def to_padded_matrix(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each list of a ragged array into zero-padded rows; return the matrix and row offsets."""
    lengths = np.diff(offsets)
    row_offsets = lengths_to_offsets(-(-lengths // width))
    matrix = np.zeros(row_offsets[-1] * width, values.dtype)
    matrix[concat_ranges(row_offsets[:-1] * width, lengths)] = values
    return matrix.reshape(-1, width), row_offsets


def mask_duplicate_terms(term_ids: np.ndarray) -> np.ndarray:
    """Sort each row and zero out duplicate terms, so that no single word dominates a passage."""
    sorted_ids = np.sort(term_ids, axis=1)
    sorted_ids[:, 1:] *= sorted_ids[:, 1:] != sorted_ids[:, :-1]
    return sorted_ids


class EmbeddingTable:
    """A dense matrix that supports sparse-dense multiplication by gathering and summing rows.

    This is bound by memory bandwidth, so rows are quantized to 16-bit fixed point, with enough
    headroom to sum ``PASSAGE_WORDS`` of them without overflow.
    """

    def __init__(self, matrix: np.ndarray):
        max_abs = max(matrix.max(), -matrix.min()) or 1.0
        self.unit = np.float32(max_abs / (np.iinfo(np.int16).max // PASSAGE_WORDS))
        self.rows = np.rint(matrix / self.unit).astype(np.int16)

    def sums(self, indices: np.ndarray) -> np.ndarray:
        """Sum the embeddings selected by each row of ``indices``. Embedding 0 must be all zeros."""
        (num_rows, width), rank = indices.shape, self.rows.shape[1]
        if width > PASSAGE_WORDS:
            num_chunks = math.ceil(width / PASSAGE_WORDS)
            chunks = np.pad(indices, [(0, 0), (0, -width % num_chunks)])
            chunks = chunks.reshape(
                num_rows * num_chunks, chunks.shape[1] // num_chunks
            )
            return self.sums(chunks).reshape(num_rows, num_chunks, rank).sum(axis=1)
        sums = np.empty((num_rows, rank), np.int16)
        batch_size = 1024 // width
        for start in range(0, num_rows, batch_size):
            embeddings = self.rows.take(indices[start : start + batch_size].T, axis=0)
            embeddings.sum(axis=0, dtype=np.int16, out=sums[start : start + batch_size])
        return sums * self.unit


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[:, None]
    )


@dataclass(frozen=True)
class LatentSpace:
    """Embeds a passage as the sum of its ``term_vectors`` (IDF times right singular vectors)."""

    idf: np.ndarray
    term_vectors: np.ndarray
    singular_values: np.ndarray


def materialize_terms(df: DataFrame, text_col: Column) -> DataFrame:
    """Materialize texts as an encoded ``terms`` column, which is several times cheaper to scan."""

    def encode(texts: pa.Array) -> pa.Array:
        words, offsets = hash_normalized_words(texts)
        return to_binary(to_term_ids(words), offsets)

    texts = ensure_parallelism(df.select(text_col.alias("text")))
    return materialize(
        texts.select(map_texts(encode, "binary", col("text")).alias("terms"))
    )


def fit_latent_space(
    corpora: Sequence[tuple[DataFrame, float]], rank: int, power_iterations: int = 0
) -> LatentSpace:
    """Fit a latent space to the passages of several ``terms`` tables, each with a total weight.

    Each passage is a unit TF-IDF vector with binary term frequencies. A table's weight is divided
    evenly among its passages.
    """
    doc_freqs = [
        _tree_aggregate(terms, _add_document_frequencies, (NUM_TERMS,), np.int64)
        for terms, _ in corpora
    ]
    total_doc_freq = np.sum(doc_freqs, axis=0)
    # Adding 1 keeps a nonzero weight for the words of a passage that makes up much of the corpus.
    idf = 1 + np.log((total_doc_freq[0] + 1) / (total_doc_freq + 1), dtype=np.float32)
    idf[0] = 0

    def multiply_by_gram(matrix: np.ndarray) -> np.ndarray:
        broadcast_table = broadcast_object(
            corpora[0][0], EmbeddingTable(idf[:, None] * matrix)
        )

        def accumulate(passages: np.ndarray, into: np.ndarray) -> None:
            _add_gram_product(passages, idf, broadcast_table.value, into)

        product = sum(
            weight
            / max(doc_freq[0], 1)
            * _tree_aggregate(terms, accumulate, matrix.shape, np.float32)
            for (terms, weight), doc_freq in zip(corpora, doc_freqs)
        )
        broadcast_table.destroy()
        return idf[:, None] * product

    basis = np.random.default_rng(0).standard_normal((NUM_TERMS, rank))
    sketch = multiply_by_gram(basis)
    for _ in range(power_iterations):
        basis = sketch @ _inverse_sqrt(sketch.T @ sketch)[0]
        sketch = multiply_by_gram(basis)
    factor = sketch @ _inverse_sqrt(basis.T @ sketch)[0]
    rotation, singular_values = _inverse_sqrt(factor.T @ factor)
    term_vectors = (idf[:, None] * (factor @ rotation)).astype(np.float32)
    return LatentSpace(idf, term_vectors, singular_values)


def _inverse_sqrt(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvectors divided by the square roots of their eigenvalues, and those roots.

    Both are ordered by descending eigenvalue. Directions that are only rounding error are zeroed.
    """
    eigvals, eigvecs = np.linalg.eigh((gram + gram.T) / 2)
    is_significant = eigvals > 1e-6 * max(eigvals[-1], 0)
    roots = np.sqrt(eigvals * is_significant)
    return (eigvecs * is_significant / np.where(is_significant, roots, 1))[
        :, ::-1
    ], roots[::-1]


def _add_document_frequencies(passages: np.ndarray, into: np.ndarray) -> None:
    """Accumulate the number of passages containing each term, with the passage count at index 0."""
    into[1:] += np.bincount(passages.ravel(), minlength=NUM_TERMS)[1:]
    into[0] += len(passages)


def _add_gram_product(
    passages: np.ndarray,
    idf: np.ndarray,
    weighted_table: EmbeddingTable,
    into: np.ndarray,
) -> None:
    """Accumulate these passages' contribution to A'A times a matrix.

    The input matrix is already IDF-weighted; the caller must apply IDF to the output.
    """
    squared_norms = np.square(idf)[passages].sum(axis=1, keepdims=True)
    # Prepend a zero row, which the padding in the posting lists below points to.
    projections = EmbeddingTable(
        np.pad(weighted_table.sums(passages) / squared_norms, [(1, 0), (0, 0)])
    )

    counts = np.bincount(passages.ravel(), minlength=NUM_TERMS)
    postings = np.argsort(passages.ravel(), kind="stable") // PASSAGE_WORDS + 1
    starts, counts[0] = lengths_to_offsets(counts)[:-1], 0
    # Bucket terms by posting list length, so each bucket is summed as one fixed-width matrix.
    length_buckets = np.ceil(4 * np.log2(np.maximum(counts, 1))) - (counts == 0)
    for bucket in np.unique(length_buckets[length_buckets >= 0]):
        term_ids = np.flatnonzero(length_buckets == bucket)
        entries = postings[concat_ranges(starts[term_ids], counts[term_ids])]
        indices, _ = to_padded_matrix(
            entries, lengths_to_offsets(counts[term_ids]), counts[term_ids].max()
        )
        into[term_ids] += projections.sums(indices)


def _tree_aggregate(
    terms: DataFrame,
    accumulate: Callable[[np.ndarray, np.ndarray], None],
    shape: tuple,
    dtype: type,
) -> np.ndarray:
    """Aggregate all passages into an array with ``accumulate``, tree-reducing the partial sums."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape, dtype)
        for batch in batches:
            for chunk in chunk_slices(batch["terms"], 2 * 1024 * 1024):
                passages, _ = to_padded_matrix(
                    *from_binary(batch["terms"][chunk], np.uint16), PASSAGE_WORDS
                )
                accumulate(mask_duplicate_terms(passages), acc)
        for slice_idx, values in enumerate(np.split(acc, NUM_SLICES)):
            yield pa.record_batch({"slice": [slice_idx], "values": [values.tobytes()]})

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        values = sum(np.frombuffer(part.as_buffer(), dtype) for part in group["values"])
        return group.slice(0, 1).set_column(1, "values", [[values.tobytes()]])

    parallelism = terms.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimated_bytes(terms)
    # Each task should read at least a quarter as many bytes as its partial sum takes to shuffle.
    max_useful_tasks = math.ceil(
        4 * input_bytes / (math.prod(shape) * np.dtype(dtype).itemsize)
    )
    num_tasks = max(
        min(parallelism, max_useful_tasks), math.ceil(input_bytes / BYTES_PER_SUM), 1
    )
    sums = terms.coalesce(num_tasks).mapInArrow(
        aggregate_partition, "slice long, values binary"
    )
    sums = sums.withColumn("part", spark_partition_id().cast("long"))
    while num_tasks > 1:
        num_tasks = math.ceil(num_tasks / FAN_IN)
        grouped = sums.withColumn("part", col("part") % num_tasks).groupBy(
            "slice", "part"
        )
        sums = grouped.applyInArrow(
            merge_partial_sums, "slice long, values binary, part long"
        )
    result = np.zeros(shape, dtype)
    for slice_idx, values, _ in sums.collect():
        np.split(result, NUM_SLICES)[slice_idx].flat = np.frombuffer(values, dtype)
    return result
