"""Benchmark decontamination using latent semantic retrieval, which also detects paraphrases.

The corpus and benchmark are embedded in a shared latent space. Each document is scanned with a
32-word sliding window and a stride of 16. A window is a candidate for every benchmark passage with
high cosine similarity to it. Each candidate is then verified by aligning its surrounding words with
the passage, and only verified candidates count as leaks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from staymart.llm.alignment import lcs_length, has_common_ngram
from staymart.llm.arrays import (
    chunk_slices,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from staymart.llm.frames import (
    ROW_KEY_TYPE,
    row_key,
    broadcast_object,
    stored_job,
    sum_column,
    sanitize_text,
    with_struct_fields,
)
from staymart.llm.latent import (
    PASSAGE_WORDS,
    NUM_TERMS,
    LatentSpace,
    EmbeddingTable,
    fit_latent_space,
    to_padded_matrix,
    mask_duplicate_terms,
    hash_normalized_words,
    materialize_terms,
    to_term_ids,
    normalize_rows,
)
from staymart.operators.joins import join_lookup
from staymart.operators.sizes import ensure_parallelism
from staymart.schemas import get_unique_column_name
from staymart.scratch import materialize

WINDOW_STRIDE = PASSAGE_WORDS // 2
# Maximum words per passage. Longer items are split into overlapping passages, searched separately.
ITEM_WORDS = 2 * PASSAGE_WORDS
# Benchmark weight relative to the corpus in the SVD, so a small benchmark still affects the space.
BENCHMARK_WEIGHT = 4.0
# Cosine similarities computed per batch. Bounds task memory even if every pair is a candidate.
COSINE_BATCH_SIZE = 250_000

_LEAK_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a document span leaks a benchmark passage.

    The span must reach both ``cosine`` and ``overlap`` (shared IDF weight divided by the smaller of
    the two IDF totals). It must then contain one of: ``lcs_share`` of the passage's words in order,
    and at least ``least_words`` (capped at the passage length); ``run_words`` consecutive passage
    words; or the verbatim answer plus ``question_share`` of the question's words in order, and at
    least ``least_question_words`` (capped at the question length).
    """

    cosine: float = 0.3
    overlap: float = 0.25
    lcs_share: float = 0.6
    least_words: int = 12
    run_words: int = 13
    question_share: float = 0.4
    least_question_words: int = 8


@stored_job
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    criteria: LeakCriteria = LeakCriteria(),
    rank: int = 128,
    block_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it leaks.

    ``answer`` names the benchmark's answer column. If omitted, the last quarter of each passage is
    used as the answer. Matching ignores case and punctuation. The benchmark is broadcast in blocks
    of about ``block_bytes`` of text, with one corpus scan per block.

    The result has ``doc_id``, ``item_id``, the best ``cosine`` and ``lcs_share``, ``answer_found``
    and ``row_key``. Texts that are null or have no words never match, on either side. Duplicate
    rows count once.
    """
    answer_col = lit("") if answer is None else sanitize_text(answer)
    columns = (
        col("item_id").cast("long"),
        sanitize_text().alias("text"),
        answer_col.alias("answer"),
    )
    items = materialize(benchmark.select(*columns).distinct())
    weighted_corpora = [
        (materialize_terms(docs, sanitize_text()), 1.0),
        (materialize_terms(items, col("text")), BENCHMARK_WEIGHT),
    ]
    space = fit_latent_space(weighted_corpora, rank)

    texts = ensure_parallelism(
        docs.select(row_key().alias("row_key"), sanitize_text().alias("text"))
    )
    total_bytes = sum_column(
        items, octet_length("text") + octet_length("answer") + 4 * rank
    )
    num_blocks = max(math.ceil(total_bytes / block_bytes), 1)
    block_id = pmod(xxhash64(*items.columns), lit(num_blocks))
    block_leaks = [
        _search_index(
            texts,
            BenchmarkIndex(items.filter(block_id == i).toArrow(), space, criteria),
        )
        for i in range(num_blocks)
    ]
    agg_exprs = [
        F.max(name).alias(name) for name in ("cosine", "lcs_share", "answer_found")
    ]
    leaks = (
        reduce(DataFrame.union, block_leaks)
        .groupBy("row_key", "item_id")
        .agg(*agg_exprs)
    )
    return leaks.select("row_key.doc_id", *leaks.columns[1:], "row_key")


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add ``contaminated``, ``n_items``, ``item_id``, ``cosine`` and ``lcs_share`` columns.

    The last three describe the match with the highest ``lcs_share``, breaking ties by lowest id,
    and are null for uncontaminated rows. Duplicates, null ids and other columns are preserved, but
    a result column overwrites an input column with the same name.
    """
    join_key = get_unique_column_name("row_key", docs)
    match_col = get_unique_column_name("match", docs)
    sort_key = struct(-col("lcs_share"), "item_id", "cosine", "lcs_share")
    summary = struct(count("*").alias("items"), F.min(sort_key).alias("best"))
    matches = leaks.groupBy("row_key").agg(summary).toDF(join_key, match_col)
    joined = join_lookup(
        docs.withColumn(join_key, row_key()), matches, [join_key], "left"
    )
    result = struct(
        col(match_col).isNotNull().alias("contaminated"),
        coalesce(col(match_col)["items"], lit(0)).alias("n_items"),
        *(
            col(match_col)["best"][name].alias(name)
            for name in ("item_id", "cosine", "lcs_share")
        ),
    )
    return with_struct_fields(joined, result).drop(join_key, match_col)


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents that appear in ``leaks``, leaving all columns unchanged."""
    join_key = get_unique_column_name("row_key", docs)
    leak_keys = leaks.select("row_key").distinct().toDF(join_key)
    return join_lookup(
        docs.withColumn(join_key, row_key()), leak_keys, [join_key], "anti"
    ).drop(join_key)


class Passage(NamedTuple):
    item_id: int | None
    words: list[int]
    question: list[int]
    answer: list[int]


class BenchmarkIndex:
    """Search index over one block of benchmark passages and their latent vectors."""

    def __init__(self, items: pa.Table, space: LatentSpace, criteria: LeakCriteria):
        self.criteria, self.idf = criteria, space.idf
        self.term_vectors = EmbeddingTable(space.term_vectors)
        self.passages = list(_iter_passages(items, max(criteria.run_words - 1, 0)))
        words = np.array(
            [word for passage in self.passages for word in passage.words], np.uint64
        )
        lengths = np.array([len(passage.words) for passage in self.passages], np.int64)
        width = lengths.max(initial=ITEM_WORDS)
        terms = mask_duplicate_terms(
            to_padded_matrix(to_term_ids(words), lengths_to_offsets(lengths), width)[0]
        )
        self.vectors = normalize_rows(self.term_vectors.sums(terms))
        self.weights = space.idf[terms].sum(axis=1)
        # Term membership bitmap, with one bit per (passage, term) pair.
        self.holds = np.zeros((len(terms), NUM_TERMS // 8), np.uint8)
        bit_masks = (1 << (terms & 7)).astype(np.uint8)
        np.bitwise_or.at(
            self.holds, (np.arange(len(terms))[:, None], terms >> 3), bit_masks
        )

    def search(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield the leaks found in ``texts`` as tuples matching ``_LEAK_SCHEMA``."""
        words, offsets = hash_normalized_words(texts)
        segments, segment_offsets = to_padded_matrix(
            to_term_ids(words), offsets, WINDOW_STRIDE
        )
        doc_indices = offsets_to_row_indices(segment_offsets)
        window_starts = offsets[doc_indices] + WINDOW_STRIDE * concat_ranges(
            0, np.diff(segment_offsets)
        )
        for window_idx, passage_idx, cosine in self._candidates(segments, doc_indices):
            passage = self.passages[passage_idx]
            doc_idx = doc_indices[window_idx]
            margin = len(passage.question) + len(passage.answer)
            start = max(window_starts[window_idx] - margin, offsets[doc_idx])
            end = min(
                window_starts[window_idx] + PASSAGE_WORDS + margin, offsets[doc_idx + 1]
            )
            if evidence := self._check(passage, words[start:end].tolist()):
                yield doc_idx, passage.item_id, cosine, *evidence

    def _candidates(
        self, segments: np.ndarray, doc_indices: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (window index, passage index, cosine similarity) for each candidate pair.

        A window is two consecutive segments of a document, or the document's only segment.
        """
        has_next = np.append(doc_indices[1:] == doc_indices[:-1], False)
        is_window_start = has_next | ~np.roll(has_next, 1)
        next_segments = np.roll(segments, -1, axis=0) * has_next[:, None]
        batch_size = max(COSINE_BATCH_SIZE // max(self.vectors.shape), 1)
        for start in range(0, len(segments), batch_size):
            vector_sums = self.term_vectors.sums(
                mask_duplicate_terms(segments[start : start + batch_size + 1])
            )
            vector_sums[:-1] += (
                vector_sums[1:] * has_next[start : start + len(vector_sums) - 1, None]
            )
            vectors = (
                vector_sums[:batch_size]
                * is_window_start[start : start + batch_size, None]
            )
            cosines = (normalize_rows(vectors) @ self.vectors.T).ravel()
            candidate_idx = np.flatnonzero(cosines >= self.criteria.cosine)
            window_idx, passage_idx = np.divmod(
                candidate_idx, max(len(self.passages), 1)
            )
            windows = np.hstack(
                [part[start : start + batch_size] for part in (segments, next_segments)]
            )
            meets_overlap = (
                self._overlap(mask_duplicate_terms(windows), window_idx, passage_idx)
                >= self.criteria.overlap
            )
            candidates = window_idx + start, passage_idx, cosines[candidate_idx]
            yield from zip(*(column[meets_overlap].tolist() for column in candidates))

    def _overlap(
        self, windows: np.ndarray, window_idx: np.ndarray, passage_idx: np.ndarray
    ) -> np.ndarray:
        """Compute the IDF-weighted overlap coefficient for each (window, passage) pair.

        A single rare word can produce a high latent cosine similarity, but not a high overlap.
        """
        terms = windows[window_idx]
        weights = self.idf[windows]
        in_passage = (
            self.holds.take(passage_idx[:, None] * (NUM_TERMS // 8) + (terms >> 3))
            >> (terms & 7)
            & 1
        )
        min_weight = np.minimum(
            weights.sum(axis=1)[window_idx], self.weights[passage_idx]
        )
        return (
            np.einsum("ij,ij->i", weights[window_idx], in_passage.astype(np.float32))
            / min_weight
        )

    def _check(self, passage: Passage, context: list[int]) -> tuple[float, bool] | None:
        """Return ``(lcs_share, answer_found)`` if the context leaks the passage, otherwise None."""
        criteria = self.criteria
        passage_len = len(passage.words)
        question_len = len(passage.question)
        lcs_len = lcs_length(passage.words, context)
        if lcs_len < min(
            criteria.least_words,
            criteria.run_words,
            criteria.least_question_words,
            question_len,
        ):
            return None
        answer_found = has_common_ngram(passage.answer, context, len(passage.answer))
        min_question_lcs = max(
            criteria.question_share * question_len,
            min(criteria.least_question_words, question_len),
        )
        is_leak = (
            lcs_len
            >= max(
                criteria.lcs_share * passage_len, min(criteria.least_words, passage_len)
            )
            or has_common_ngram(passage.words, context, criteria.run_words)
            or (
                answer_found
                and lcs_length(passage.question, context) >= min_question_lcs
            )
        )
        return (lcs_len / passage_len, answer_found) if is_leak else None


def _iter_passages(items: pa.Table, overlap: int) -> Iterator[Passage]:
    def tokenize_column(name: str) -> list[np.ndarray]:
        words, offsets = hash_normalized_words(items[name].combine_chunks())
        return np.split(words, offsets[1:-1])

    rows = zip(
        items["item_id"].to_pylist(), tokenize_column("text"), tokenize_column("answer")
    )
    for item_id, text, answer in rows:
        for chunk in _split_with_overlap(text, overlap) if len(text) else []:
            words, question_len = chunk.tolist(), len(chunk) - len(chunk) // 4
            if len(answer):
                yield Passage(item_id, words, words, answer.tolist())
            else:
                yield Passage(
                    item_id, words, words[:question_len], words[question_len:]
                )


def _split_with_overlap(words: np.ndarray, overlap: int) -> list[np.ndarray]:
    """Split words into evenly sized chunks that overlap by ``overlap`` words.

    Every n-gram of ``overlap + 1`` words therefore falls within a single chunk. Chunks exceed
    ``ITEM_WORDS`` only if the overlap is more than half of that limit.
    """
    span = len(words) - overlap
    stride = max(ITEM_WORDS - overlap, overlap)
    num_chunks = max(math.ceil(span / stride), 1)
    return [
        words[span * i // num_chunks : span * (i + 1) // num_chunks + overlap]
        for i in range(num_chunks)
    ]


def _search_index(texts: DataFrame, index: BenchmarkIndex) -> DataFrame:
    broadcast_index = broadcast_object(texts, index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                leaks = pa.array(
                    broadcast_index.value.search(batch["text"][chunk]),
                    pa.struct(_LEAK_SCHEMA),
                )
                leaks = pa.RecordBatch.from_struct_array(leaks)
                yield leaks.set_column(
                    0, "row_key", batch["row_key"][chunk].take(leaks["row"])
                )

    match_schema = "item_id long, cosine double, lcs_share double, answer_found boolean"
    matches = materialize(
        texts.mapInArrow(search_partition, f"row_key {ROW_KEY_TYPE}, {match_schema}")
    )
    broadcast_index.destroy()
    return matches
