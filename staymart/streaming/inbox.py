"""Helpers for streaming Parquet files from an inbox directory."""

from collections.abc import Callable, Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from staymart.operators.sizes import ensure_parallelism
from staymart.sources.warehouse import Warehouse

StreamJob = Callable[[DataFrame, Warehouse], DataStreamWriter]


def read_inbox(spark: SparkSession, inbox_dir: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files arriving in ``inbox_dir`` with the given schema."""
    return spark.readStream.schema(schema).parquet(inbox_dir)


def run_available_now(
    job: StreamJob, warehouse: Warehouse, inbox_dir: str, schema: StructType
) -> None:
    """Resume the job from its checkpoint, process all available files, then stop."""
    writer = job(read_inbox(warehouse.spark, inbox_dir, schema), warehouse)
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    job: StreamJob, warehouse: Warehouse, inbox_dir: str, batches: Iterable[DataFrame]
) -> None:
    """Replay stored rows by writing each batch to the inbox and running the job after each one."""
    for batch_df in batches:
        ensure_parallelism(batch_df).write.mode("append").parquet(inbox_dir)
        run_available_now(job, warehouse, inbox_dir, batch_df.schema)


def split_into_ranges(
    df: DataFrame, column: str, num_ranges: int = 3
) -> list[DataFrame]:
    """Split ``df`` into up to ``num_ranges`` ascending ranges of a non-null integer column."""
    min_value, max_value = (
        bound or 0 for bound in df.agg(F.min(column), F.max(column)).first()
    )
    bounds = [
        min_value + (max_value - min_value + 1) * n // num_ranges
        for n in range(num_ranges + 1)
    ]
    return [
        df.filter(col(column).between(lo, hi - 1))
        for lo, hi in pairwise(bounds)
        if lo < hi
    ]
