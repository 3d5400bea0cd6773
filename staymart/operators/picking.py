"""Row selection: top-k per group, deduplication and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank as ``place``.

    Spark also applies the limit before the shuffle, so a hot group shuffles ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all columns. Null keys form their own group."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key. Null times sort oldest; ties go to the highest tiebreaker."""
    sort_cols = dict.fromkeys(
        [time_col, *tiebreakers, *(name for name in df.columns if name not in keys)]
    )
    # Spark uses a sort aggregate here, which is slow if the first key has low cardinality (e.g. city).
    key_hash = xxhash64(struct(*keys)).alias("_spread")
    latest = df.groupBy(key_hash, *keys).agg(F.max(struct(*sort_cols)).alias("_newest"))
    return latest.select(*keys, "_newest.*").select(*df.columns)


def random_index(size: Column | int, seed: int, *id_cols: Column | str) -> Column:
    """Return a uniform index from 0 to ``size`` - 1, determined by ``seed`` and ``id_cols``.

    Unlike ``rand``, it is stable under reordering, repartitioning and recomputation.
    """
    return pmod(xxhash64(lit(seed).cast("long"), *id_cols), lit(size))
