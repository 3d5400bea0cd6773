"""Size estimation and skew detection, used to decide when to broadcast or to split a group.

Splitting a group costs extra shuffles, so the operators split only groups that need it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, lit, pmod, xxhash64

from staymart.scratch import materialize

# Session config key and default for the row count above which a group is considered hot.
HOT_ROWS_SETTING = "spark.staymart.hotRows"
DEFAULT_HOT_ROWS = 100_000

# Hot keys are hashed into this many slots, which bounds the size of the hot key table.
NUM_SLOTS = 2**20

# Maximum number of slots to inline in a query plan as literals.
MAX_INLINE_SLOTS = 1_000

# Sample about this many rows per hot group, which estimates its size to within a few percent.
ROWS_PER_ESTIMATE = 1_000

# Up to this compressed size, detecting hot keys costs more than processing everything in one task.
SMALL_BYTES = 10 * 1024 * 1024

# Minimum compressed input size per task when every row has to be parsed.
BYTES_PER_PARSING_TASK = 128 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and overestimates joins.

    It does not account for ``explode``, so materialize exploded rows before using them as a lookup.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= _broadcast_threshold(df)


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to ignore skew."""
    return estimated_bytes(df) <= min(_broadcast_threshold(df), SMALL_BYTES)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is small, so a skew check and both branches share one scan."""
    return df if is_small(df) else materialize(df)


def hot_row_limit(df: DataFrame) -> int:
    """Return the maximum number of rows per key to process in a single task."""
    return int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def hash_slot(key_hash: Column) -> Column:
    """Map a key hash to its slot."""
    return pmod(key_hash, lit(NUM_SLOTS)).cast("int")


def find_hot_slots(
    df: DataFrame, key_hash: Column, count_col: str | None = None
) -> dict[int, int]:
    """Map the slot of each hot key to the number of tasks that its rows need.

    Row counts are read from ``count_col`` of a per-key aggregate, or else estimated from a sample.
    Estimates affect only partitioning, never which rows are processed.
    """
    limit = hot_row_limit(df)
    if count_col:
        task_counts = df.select(
            key_hash.alias("key"), ceil(col(count_col) / limit).alias("tasks")
        )
    else:
        fraction = min(1.0, ROWS_PER_ESTIMATE / limit)
        num_tasks = ceil(count("*") / (fraction * limit)).alias("tasks")
        task_counts = (
            df.sample(fraction, seed=0).groupBy(key_hash.alias("key")).agg(num_tasks)
        )
    hot_slots = (
        task_counts.filter(col("tasks") > 1).groupBy(hash_slot(col("key"))).max("tasks")
    )
    return dict(hot_slots.collect())


def in_hot_group(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate on ``keys`` that is true for groups too large for one task.

    It also applies to aggregates derived from ``df``. If there are too many hot groups to inline,
    all groups are treated as hot.
    """
    if is_small(df):
        return lit(False)
    key_hash = xxhash64(*keys)
    hot_slots = find_hot_slots(df, key_hash)
    return (
        hash_slot(key_hash).isin(*hot_slots)
        if 0 < len(hot_slots) <= MAX_INLINE_SLOTS
        else lit(bool(hot_slots))
    )


def ensure_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan whose input splits would leave at least half the cores idle in parsing.

    Shuffled and streaming DataFrames are returned unchanged.
    """
    if df.isStreaming:
        return df
    execution = df._jdf.queryExecution()
    if execution.executedPlan().nodeName() == "AdaptiveSparkPlan":
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, estimated_bytes(df) // BYTES_PER_PARSING_TASK)
    num_splits = max(execution.toRdd().getNumPartitions(), 1)
    return (
        df.repartition(num_tasks, *partition_cols)
        if num_tasks >= 2 * num_splits
        else df
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
