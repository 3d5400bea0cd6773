"""Skew-aware lookup joins, for data where a few hot keys may hold most of the rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from staymart.operators.sizes import (
    MAX_INLINE_SLOTS,
    fits_broadcast,
    find_hot_slots,
    is_small,
    hash_slot,
)
from staymart.schemas import get_unique_column_name


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    count: str | None = None,
) -> DataFrame:
    """Run a skew-aware ``df.join(lookup, on, how)`` for an inner, left, semi or anti join.

    The lookup is broadcast if it is small enough. Otherwise hot keys are salted across tasks, and
    their lookup rows are replicated for every salt. Detecting hot keys takes an extra scan of the
    key columns, so materialize ``df`` first if it is expensive to compute. The scan is skipped
    if ``count`` names a lookup column that holds the row count of each key.
    """
    on = list(on)
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), on, how)
    key_hash = xxhash64(*(col(name).cast(df.schema[name].dataType) for name in on))
    hot_slots = (
        {} if is_small(df) else find_hot_slots(lookup if count else df, key_hash, count)
    )
    if not hot_slots:
        return df.join(lookup, on, how)

    tasks_col, salt_col = (
        get_unique_column_name(name, df, lookup) for name in ("_tasks", "_salt")
    )
    salted, replicated = (
        _with_task_counts(side, hash_slot(key_hash), hot_slots, tasks_col)
        for side in (df, lookup)
    )
    # Salting by partition id splits even identical rows and, unlike a random salt, is retry-safe.
    salted = salted.withColumn(salt_col, spark_partition_id() % col(tasks_col))
    replicated = replicated.withColumn(
        salt_col, explode(sequence(lit(0), col(tasks_col) - 1))
    )
    return (
        salted.drop(tasks_col)
        .join(replicated.drop(tasks_col), [*on, salt_col], how)
        .drop(salt_col)
    )


def _with_task_counts(
    df: DataFrame, slot: Column, hot_slots: dict[int, int], output_col: str
) -> DataFrame:
    """Add the task count of each row's slot, via a map literal or, for many slots, a join."""
    if len(hot_slots) <= MAX_INLINE_SLOTS:
        task_map = expr(
            f"map({', '.join(f'{slot_id}, {tasks}' for slot_id, tasks in hot_slots.items())})"
        )
        return df.withColumn(
            output_col, when(slot.isin(*hot_slots), task_map[slot]).otherwise(1)
        )
    slot_col = get_unique_column_name("_slot", df)
    # There is at most one row per slot, which bounds the broadcast size.
    task_counts = df.sparkSession.createDataFrame(
        pa.table({slot_col: [*hot_slots], output_col: [*hot_slots.values()]})
    )
    joined = df.join(broadcast(task_counts), slot == col(slot_col), "left").drop(
        slot_col
    )
    return joined.withColumn(output_col, coalesce(output_col, lit(1)))


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two aggregates of the same groups, using null-safe equality on the join keys."""
    renamed = right.withColumnsRenamed({name: f"_{name}" for name in on})
    conditions = [col(name).eqNullSafe(col(f"_{name}")) for name in on]
    return left.join(renamed, conditions).drop(*(f"_{name}" for name in on))
