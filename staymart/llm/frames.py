"""Shared DataFrame helpers for corpus operators: text columns, row keys and materialization."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from staymart.llm.arrays import chunk_slices
from staymart.scratch import materialize_and_clean_up

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
ROW_KEY_ARROW_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def row_key() -> Column:
    """Build the key for joining results back to documents: ``doc_id`` and a hash of the text.

    Unlike the id alone, it matches when the id is null and distinguishes texts that share an id.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(col("text")).alias("text_hash"))


def quoted_col(col_name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + col_name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, dropping existing columns with the same names.

    The struct is evaluated once per row, as downstream filters cannot be pushed down into it.
    """
    field_names = {
        name.lower() for name in df.select(struct_col).schema[0].dataType.names
    }
    other_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_cols, inline(array(struct_col)))


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: Column
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in chunks of a few megabytes."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_slices(texts)])

    return arrow_udf(apply_in_chunks, return_type)(text_col)


def broadcast_object(df: DataFrame, value: object) -> Broadcast:
    """Broadcast an object of bounded size, including its code, using the SparkContext of ``df``.

    Each worker deserializes it once and reuses it across tasks.
    """
    return df.sparkSession.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def sum_column(df: DataFrame, column: Column) -> int:
    """Return the sum of an integer column, or 0 if the DataFrame is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def stored_job(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to run eagerly and leave only its final result on disk.

    Each step materializes a table in shared storage, so losing an executor recomputes at most one
    step, and a step's shuffle files can be deleted as soon as its table is written.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with _shuffle_cleanup(df.sparkSession):
            return materialize_and_clean_up(
                df.sparkSession, lambda: operator(df, *args, **kwargs)
            )

    return wrapper


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
