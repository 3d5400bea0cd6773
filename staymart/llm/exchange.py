"""Sharded request/response exchange for corpus-wide n-gram lookups from blocks of documents.

Shuffling one row per n-gram would move many times the size of the text. Instead, each block sends
its distinct keys once, batched into one row of arrays per key range, and receives responses in the
same format. This limits skew: even a hot key covering a third of the corpus adds only one entry per
block to its shard. The shard count scales with the key count, so groups do not grow with the input.
"""

import pickle
from collections.abc import Iterator
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from staymart.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    run_offsets,
    to_binary,
    to_lists,
)
from staymart.llm.frames import sum_column

BYTES_PER_WORD = 6
KEYS_PER_SHARD = 500_000
# Use several shards per shuffle partition to reduce skew from hash partitioning.
SHARDS_PER_PARTITION = 4

Columns = dict[str, np.ndarray]
# Maps each column name to its values (one per request) and a mask of which ones to send.
Responses = dict[str, tuple[np.ndarray, np.ndarray]]


class ExchangeSpec(Protocol):
    """The three phases of an exchange and the Spark output schema of each."""

    question_columns: str
    answer_columns: str
    result_columns: str

    def ask(self, batch: pa.RecordBatch) -> Iterator[tuple[Columns, Any]]:
        """Yield the requests for each block in the batch, plus state to pass to ``finish``.

        The ``key`` column must hold sorted, uniformly distributed signed 32- or 64-bit integers.
        """

    def answer(self, requests: Columns) -> Responses:
        """Compute the responses to all blocks' requests for one key range."""

    def finish(self, responses: Columns, state: Any) -> pa.Table:
        """Build the result for one block. Responses arrive in request order."""


def estimate_word_count(docs: DataFrame) -> int:
    """Estimate the total word count from the exact byte size of the texts."""
    return sum_column(docs, octet_length("text")) // BYTES_PER_WORD


def run_exchange(df: DataFrame, spec: ExchangeSpec, expected_keys: int) -> DataFrame:
    """Run the exchange over ``df``, with one shuffle for requests and one for responses."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(
        SHARDS_PER_PARTITION * num_partitions, expected_keys // KEYS_PER_SHARD
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in spec.ask(batch))
        for block, (requests, state) in enumerate(
            blocks, TaskContext.get().partitionId() << 32
        ):
            yield _build_shard_requests(block, requests, state, num_shards)

    def handle_requests(messages: pa.Table) -> pa.Table:
        requests, offsets = _unpack(messages.drop_columns(["shard", "block", "notes"]))
        payload = {
            name: to_lists(values[send_mask], lengths_to_offsets(send_mask)[offsets])
            for name, (values, send_mask) in spec.answer(requests).items()
        }
        return pa.table(
            {name: messages[name] for name in ("shard", "block", "notes")} | payload
        )

    def finalize_block(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("shard")
        responses, _ = _unpack(messages.drop_columns(["shard", "block", "notes"]))
        return spec.finish(
            responses, pickle.loads(b"".join(messages["notes"].to_pylist()))
        )

    envelope_schema = "shard int, block long, notes binary"
    # Sort for determinism: a retried task must rebuild the same blocks, because some shards may
    # have already responded to them.
    return (
        df.sortWithinPartitions(*df.columns)
        .mapInArrow(emit_requests, f"{envelope_schema}, {spec.question_columns}")
        .groupBy("shard")
        .applyInArrow(handle_requests, f"{envelope_schema}, {spec.answer_columns}")
        .groupBy("block")
        .applyInArrow(finalize_block, spec.result_columns)
    )


def _build_shard_requests(
    block_id: int, requests: Columns, state: Any, num_shards: int
) -> pa.RecordBatch:
    """Build one request row per target shard, each with a slice of the block's pickled state."""
    keys = requests["key"]
    key_prefixes = (keys >> (8 * keys.itemsize - 32)).astype(np.int64) + 2**31
    shard_ids = (key_prefixes * num_shards >> 32).astype(np.int32)
    offsets = run_offsets(shard_ids) if len(keys) else np.zeros(2, np.int64)
    target_shards = (
        shard_ids[offsets[:-1]]
        if len(keys)
        else np.array([hash((block_id,)) % num_shards], np.int32)
    )
    pickled = np.frombuffer(pickle.dumps(state), np.uint8)
    envelope = {
        "shard": target_shards,
        "block": np.full(len(target_shards), block_id, np.int64),
        "notes": to_binary(
            pickled, np.arange(len(offsets)) * len(pickled) // len(target_shards)
        ),
    }
    payload = {name: to_lists(values, offsets) for name, values in requests.items()}
    return pa.record_batch(envelope | payload)


def _unpack(payload: pa.Table) -> tuple[Columns, np.ndarray]:
    columns = {name: from_lists(payload[name])[0] for name in payload.column_names}
    return columns, from_lists(payload.column(0))[1]
