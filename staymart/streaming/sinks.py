"""Sinks that write micro-batches to warehouse tables exactly once across restarts.

On restart, Spark replays the unfinished micro-batch with the same rows and epoch ID. Jobs tag each
write with that ID, and a table accepts each tag only once, making writes idempotent. Epoch IDs
reset under a new checkpoint, so the tag also includes the query ID stored in the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from staymart.scratch import clearing_scratch
from staymart.sources.table import Table
from staymart.sources.warehouse import Warehouse


class MissingCheckpointError(RuntimeError):
    """Raised when a table contains streaming aggregates whose checkpoint is missing."""


def build_foreach_batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch(batch_df, tag)``, checkpointed in the warehouse."""

    def run_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with clearing_scratch(warehouse.spark):
            process_batch(batch_df, f"{name}-{query_id.replace('-', '')}-{epoch_id}")

    checkpoint_path = f"{warehouse.root}/checkpoints/{name}"
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(run_batch)


def build_upsert_writer(
    aggregates: DataFrame, warehouse: Warehouse, name: str, table: Table
) -> DataStreamWriter:
    """Build a writer that upserts the changed rows of a streaming aggregation into a keyed table.

    A new checkpoint has no state for stored aggregates, so the job fails before overwriting them.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if table.folder.finished_write(f"upsert-{tag}"):
            # Force evaluation: Spark only commits its state when the rows are computed.
            batch_df.write.format("noop").mode("append").save()
        elif tag.endswith("-0") and table.exists():
            raise MissingCheckpointError(
                f"{table.folder.path} was written under another checkpoint"
            )
        else:
            table.upsert(batch_df, tag)

    return build_foreach_batch_writer(
        aggregates, warehouse, name, process_batch
    ).outputMode("update")
