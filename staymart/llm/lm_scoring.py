"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is estimated from the target documents and one from the whole corpus. Both use the
same vocabulary, order and smoothing, and the background counts are scaled to the size of the
target. The difference between a token's losses under the two models thus reflects only the text.

Each order is smoothed towards the next lower one, and the lowest towards the uniform distribution:
``P(w | h) = (count(h, w) + prior * P(w | shorter h)) / (count(h) + prior)``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, posexplode, struct

from staymart.llm.arrays import (
    chunk_slices,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    to_lists,
)
from staymart.llm.exchange import Responses, Columns, run_exchange
from staymart.llm.frames import stored_job, sum_column, sanitize_text
from staymart.llm.words import ISOLATE_PUNCTUATION, word_hashes
from staymart.operators.joins import join_lookup
from staymart.operators.sizes import ensure_parallelism
from staymart.scratch import materialize_and_clean_up, materialize

# Sentinel codes used alongside word hashes. The empty n-gram's count is the total token count.
EMPTY, BOUNDARY, UNKNOWN, OUTSIDE = np.arange(4, dtype=np.uint64)
# Word statuses. A known word is FIRST in exactly one block, so counting these gives the vocab size.
RARE, KNOWN, FIRST = 0, 1, 2

# Maximum text size per block, unless a single document is larger.
BLOCK_BYTES = 2 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MODELS = ("target", "background")
# N-grams are counted one hash partition at a time, so only one part's shuffle data is on disk.
NUM_PARTS = 2
# Most totals are encoded in one byte. Totals at or above this value use an overflow column.
LARGE_COUNT = 127


@stored_job
def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    *,
    min_count: int = 2,
    prior: float = 500.0,
) -> DataFrame:
    """Score every document against the target: the documents whose ``doc_id`` is in ``target``.

    Tokens are words and runs of punctuation, with ASCII letters lowercased. The vocabulary holds
    every token that occurs at least ``min_count`` times in the corpus; all others map to a single
    unknown token. All n-grams of all documents are counted, keyed by their 64-bit hashes.
    Scoring is leave-one-out: a document's own counts are excluded, so being in the target is no
    advantage. Counts from its copies and duplicate rows are still included.

    Returns one row per input row, with only these columns: ``doc_id``, ``in_target`` (false for a
    null id), ``n_tokens``, ``target_entropy`` and ``background_entropy`` (mean loss in bits), and
    ``score`` (target minus background). Lower is more similar to the target. The last three are 0
    for a null or empty text, and every score is 0 if the target is empty.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    with _limit_arrow_batch_size(docs.sparkSession):
        blocks = materialize_and_clean_up(
            docs.sparkSession, lambda: _annotate_blocks(docs, target, min_count)
        )
        models = _MatchedModels(order, sum_column(blocks, col("n_first")), prior)
        scores = _with_ngram_totals(blocks, order).mapInArrow(
            models.score, models.result_columns
        )
        return materialize(scores)


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about one block, as the JVM and Python each hold several copies."""
    previous_limit = spark.conf.get(BATCH_BYTES_SETTING)
    spark.conf.set(BATCH_BYTES_SETTING, BLOCK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, previous_limit)


def _with_ngram_totals(blocks: DataFrame, order: int) -> DataFrame:
    """Add one column per hash partition with the global counts of each block's n-grams."""
    keys_per_part = max(order - 1, 1) * sum_column(blocks, col("n_tokens")) // NUM_PARTS
    with_totals = blocks
    for part in range(NUM_PARTS):
        totals = materialize(
            run_exchange(blocks, _NGramTotalsExchange(order, part), keys_per_part)
        )
        totals_struct = struct(*totals.columns[1:]).alias(f"part_{part}")
        with_totals = with_totals.join(totals.select("block", totals_struct), "block")
    return with_totals


def _annotate_blocks(docs: DataFrame, target: DataFrame, min_count: int) -> DataFrame:
    """Build the blocks and add each word's vocabulary status and the target document indices."""
    blocks = materialize(_build_blocks(docs))
    words = blocks.select("block", "n_tokens", "words", "tokens")
    statuses = run_exchange(
        words, _VocabularyExchange(min_count), sum_column(blocks, col("n_words"))
    )
    block_docs = blocks.select("block", posexplode("doc_ids").alias("place", "doc_id"))
    target_docs = join_lookup(
        block_docs, target.select("doc_id").distinct(), ["doc_id"], "semi"
    )
    target_indices = target_docs.groupBy("block").agg(
        collect_list("place").alias("targets")
    )
    return blocks.join(materialize(statuses), "block").join(
        target_indices, "block", "left"
    )


def _build_blocks(docs: DataFrame) -> DataFrame:
    """Dictionary-encode each block of texts as one row of word hashes and token indices."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"], BLOCK_BYTES)
        )
        for block_id, rows in enumerate(chunks, TaskContext.get().partitionId() << 32):
            hashes, offsets = word_hashes(rows["text"], ISOLATE_PUNCTUATION)
            encoded = pc.dictionary_encode(hashes.view(np.int64))
            words = np.asarray(encoded.dictionary)
            tokens = np.asarray(encoded.indices, np.int32)
            # Group the bytes by significance (byte shuffle) so the high-order ones compress well.
            byte_planes = tokens.view(np.uint8).reshape(-1, 4).T.tobytes()
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "n_words": [len(words)],
                    "n_tokens": [len(tokens)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
                    "lengths": to_lists(
                        np.diff(offsets), lengths_to_offsets([len(rows)])
                    ),
                    "words": [words.tobytes()],
                    "tokens": [pa.compress(byte_planes, "zstd", asbytes=True)],
                }
            )

    texts = ensure_parallelism(
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    payload_schema = (
        "doc_ids array<long>, lengths array<long>, words binary, tokens binary"
    )
    return texts.mapInArrow(
        encode, f"block long, n_words long, n_tokens long, {payload_schema}"
    )


def _scalar_to_array(scalar: pa.BinaryScalar, dtype: type) -> np.ndarray:
    return np.frombuffer(scalar.as_py(), dtype)


class _Block:
    """Accessor for one row of the blocks table."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.cells = {name: batch[name][row] for name in batch.column_names}
        self.number = self.cells["block"].as_py()

    @classmethod
    def each(cls, batch: pa.RecordBatch) -> Iterator["_Block"]:
        return (cls(batch, row) for row in range(len(batch)))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct word hashes and the indices that sort them into request order."""
        hashes = _scalar_to_array(self.cells["words"], np.int64)
        return hashes, np.argsort(hashes)

    def tokens(self) -> np.ndarray:
        """Return each token's index into the block's distinct words."""
        n_bytes = 4 * self.cells["n_tokens"].as_py()
        byte_planes = np.frombuffer(
            pa.decompress(self.cells["tokens"].as_py(), n_bytes, "zstd"), np.uint8
        )
        return np.stack(byte_planes.reshape(4, -1), axis=1).ravel().view(np.int32)

    def in_target(self) -> np.ndarray:
        """Return a boolean mask of the documents that are in the target."""
        mask = np.zeros(len(self.cells["doc_ids"]), bool)
        mask[self.cells["targets"].as_py() or []] = True
        return mask

    def ngram_keys(self, order: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return n-gram keys by order and end position, and offsets of the left-padded texts."""
        hashes, sort_indices = self.words()
        words = hashes.astype(np.uint64)
        words[
            sort_indices[_scalar_to_array(self.cells["verdicts"], np.int8) == RARE]
        ] = UNKNOWN
        lengths = np.asarray(self.cells["lengths"].values)
        padding = order - 1
        offsets = lengths_to_offsets(lengths + padding)
        stream = np.full(offsets[-1], BOUNDARY)
        stream[concat_ranges(offsets[:-1] + padding, lengths)] = words[self.tokens()]
        keys_by_order = [mix64(stream)]
        positions = concat_ranges(0, lengths + padding)
        for context_length in range(1, order):
            rolling_hashes = (
                np.roll(keys_by_order[-1], 1) * np.uint64(0x9E3779B97F4A7C15) + stream
            )
            # An n-gram that would start in the previous document gets a sentinel code.
            keys_by_order.append(
                mix64(np.where(positions >= context_length, rolling_hashes, OUTSIDE))
            )
        return [keys.view(np.int64) for keys in keys_by_order], offsets


class _NGrams:
    """A block's n-grams of one order, one per end position, sorted into runs of equal keys."""

    def __init__(self, keys: np.ndarray, doc_indices: np.ndarray):
        self.order = np.argsort(keys, kind="stable")
        keys = keys[self.order]
        self.document = doc_indices[self.order]
        self.runs = run_offsets(keys)
        self.distinct = keys[self.runs[:-1]]
        self.own_runs = run_offsets(keys, self.document)

    def elsewhere(self, totals: np.ndarray, in_model: np.ndarray) -> np.ndarray:
        """Return each position's n-gram total, minus its own document's count if ``in_model``."""
        doc_counts = np.diff(self.own_runs)
        counts = np.empty(len(self.order))
        doc_counts = np.repeat(doc_counts, doc_counts) * in_model[self.document]
        counts[self.order] = np.repeat(totals, np.diff(self.runs)) - doc_counts
        return counts


def _prepend_empty_ngram(distinct_by_order: list[np.ndarray]) -> np.ndarray:
    """Concatenate the empty n-gram's key and a block's distinct keys of each order."""
    return np.concatenate([mix64(np.array([EMPTY])).view(np.int64), *distinct_by_order])


@dataclass(frozen=True)
class _VocabularyExchange:
    """Looks up which of a block's words occur at least ``min_count`` times in the corpus."""

    min_count: int

    question_columns = "key array<long>, uses array<int>"
    answer_columns = "verdict array<byte>"
    result_columns = "block long, verdicts binary, n_first long"

    def ask(self, batch: pa.RecordBatch) -> Iterator[tuple[Columns, int]]:
        for block in _Block.each(batch):
            (hashes, sort_indices), counts = block.words(), np.bincount(
                block.tokens()
            ).astype(np.int32)
            yield {
                "key": hashes[sort_indices],
                "uses": counts[sort_indices],
            }, block.number

    def answer(self, requests: Columns) -> Responses:
        _, first_indices, word_indices = np.unique(
            requests["key"], return_index=True, return_inverse=True
        )
        in_vocab = np.bincount(word_indices, requests["uses"]) >= self.min_count
        statuses = np.where(in_vocab, KNOWN, RARE).astype(np.int8)[word_indices]
        statuses[first_indices[in_vocab]] = FIRST
        return {"verdict": (statuses, np.ones(len(word_indices), bool))}

    def finish(self, responses: Columns, block_id: int) -> pa.Table:
        statuses = responses["verdict"]
        n_first = np.count_nonzero(statuses == FIRST)
        return pa.table(
            {
                "block": [block_id],
                "verdicts": [statuses.tobytes()],
                "n_first": [n_first],
            }
        )


@dataclass(frozen=True)
class _NGramTotalsExchange:
    """Looks up the target and corpus counts of a block's n-grams in one hash partition."""

    order: int
    part: int

    question_columns = "key array<long>, target array<int>, background array<int>"
    answer_columns = ", ".join(
        f"{name} array<byte>, large_{name} array<long>" for name in MODELS
    )
    result_columns = "block long, " + ", ".join(
        f"{m} binary, large_{m} binary" for m in MODELS
    )

    def ask(self, batch: pa.RecordBatch) -> Iterator[tuple[Columns, int]]:
        for block in _Block.each(batch):
            (keys_by_order, offsets), in_target = (
                block.ngram_keys(self.order),
                block.in_target(),
            )
            n_tokens = np.diff(offsets) - (self.order - 1)
            target_mask = in_target[offsets_to_row_indices(offsets)]
            distinct_by_order = []
            target_counts = [[n_tokens[in_target].sum()]]
            background_counts = [[n_tokens.sum()]]
            for keys in keys_by_order:
                distinct_keys, counts = np.unique(keys, return_counts=True)
                target_indices = np.searchsorted(
                    distinct_keys, np.sort(keys[target_mask])
                )
                distinct_by_order.append(distinct_keys)
                target_counts.append(
                    np.bincount(target_indices, minlength=len(distinct_keys))
                )
                background_counts.append(counts)
            keys = _prepend_empty_ngram(distinct_by_order)
            request_indices = self.asked(keys)
            requests = {
                "key": keys[request_indices],
                "target": np.concatenate(target_counts, dtype=np.int32)[
                    request_indices
                ],
                "background": np.concatenate(background_counts, dtype=np.int32)[
                    request_indices
                ],
            }
            yield requests, block.number

    def asked(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys in this hash partition, in request order."""
        indices = np.flatnonzero(keys % NUM_PARTS == self.part)
        return indices[np.argsort(keys[indices], kind="stable")]

    def answer(self, requests: Columns) -> Responses:
        _, ngram_indices = np.unique(requests["key"], return_inverse=True)
        responses = {}
        for model in MODELS:
            totals = np.bincount(ngram_indices, requests[model]).astype(np.int64)[
                ngram_indices
            ]
            responses[model] = np.minimum(totals, LARGE_COUNT).astype(np.int8), np.ones(
                len(ngram_indices), bool
            )
            responses[f"large_{model}"] = totals, totals >= LARGE_COUNT
        return responses

    def finish(self, responses: Columns, block_id: int) -> pa.Table:
        serialized = {name: [values.tobytes()] for name, values in responses.items()}
        return pa.table({"block": [block_id]} | serialized)


@dataclass(frozen=True)
class _MatchedModels:
    order: int
    known_words: int
    prior: float

    result_columns = (
        "doc_id long, in_target boolean, n_tokens long, "
        "target_entropy double, background_entropy double, score double"
    )

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(self._scores, _Block.each(batch))

    def _scores(self, block: _Block) -> pa.RecordBatch:
        (ngrams_by_order, offsets), in_target = (
            block.ngram_keys(self.order),
            block.in_target(),
        )
        ngrams_by_order = [
            _NGrams(keys, offsets_to_row_indices(offsets)) for keys in ngrams_by_order
        ]
        order_offsets = 1 + lengths_to_offsets(
            [len(ngrams.distinct) for ngrams in ngrams_by_order]
        )
        totals = self._totals(
            block, _prepend_empty_ngram([ngrams.distinct for ngrams in ngrams_by_order])
        )
        n_tokens = np.diff(offsets) - (self.order - 1)
        token_positions = concat_ranges(offsets[:-1] + self.order - 1, n_tokens)
        doc_indices = offsets_to_row_indices(lengths_to_offsets(n_tokens))

        def compute_cross_entropy(model: str, in_model: np.ndarray) -> np.ndarray:
            (total_tokens,), *totals_by_order = np.split(
                totals[model], order_offsets[:-1]
            )
            scale = totals["target"][0] / max(total_tokens, 1)
            probs = np.full(len(token_positions), 1 / (self.known_words + 1))
            context_counts = (total_tokens - n_tokens * in_model)[doc_indices]
            for ngrams, ngram_totals in zip(ngrams_by_order, totals_by_order):
                counts = ngrams.elsewhere(ngram_totals, in_model)
                smoothed = scale * counts[token_positions] + self.prior * probs
                probs = smoothed / (scale * context_counts + self.prior)
                context_counts = counts[token_positions - 1]
            return np.bincount(
                doc_indices, -np.log2(probs), len(n_tokens)
            ) / np.maximum(n_tokens, 1)

        target_entropy = compute_cross_entropy("target", in_target)
        background_entropy = compute_cross_entropy(
            "background", np.ones_like(in_target)
        )
        entropies = {
            "target_entropy": target_entropy,
            "background_entropy": background_entropy,
        }
        doc_ids = block.cells["doc_ids"].values
        doc_columns = {"doc_id": doc_ids, "in_target": in_target, "n_tokens": n_tokens}
        return pa.record_batch(
            doc_columns | entropies | {"score": target_entropy - background_entropy}
        )

    def _totals(self, block: _Block, keys: np.ndarray) -> Columns:
        """Gather each model's total for each of the block's keys from all hash partitions."""
        totals = {model: np.empty(len(keys), np.int64) for model in MODELS}
        for part in range(NUM_PARTS):
            responses = block.cells[f"part_{part}"]
            request_indices = _NGramTotalsExchange(self.order, part).asked(keys)
            for model in MODELS:
                counts = _scalar_to_array(responses[model], np.int8).astype(np.int64)
                counts[counts == LARGE_COUNT] = _scalar_to_array(
                    responses[f"large_{model}"], np.int64
                )
                totals[model][request_indices] = counts
        return totals
