"""Exact ranks, medians and quantiles of groups of any size.

Spark's exact percentile holds all distinct values of a group in the memory of one task, so it is
used only for groups that pass a size check. For larger groups, values are counted before the
shuffle, and the cumulative counts are computed band by band.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    percentile,
    when,
    zeroifnull,
)

from staymart.operators.ordered import value_band, with_running_aggregate
from staymart.operators.sizes import in_hot_group, is_small
from staymart.scratch import materialize


def ranked_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value.

    ``copies`` counts the group's rows with that value, ``below`` lower ones, and ``total`` all.
    """
    return _rank_value_counts(
        _value_counts(df, keys, value_col, lit(1)), keys, value_col
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate the output of :func:`ranked_values` to the value at the 1-based ``rank``."""
    return F.max(when(col("below") < rank, col(value_col)))


def median_of(value_col: str) -> Column:
    """Aggregate :func:`ranked_values` to the median: the middle value or mean of the middle two."""
    lower = value_at_rank(value_col, expr("(total + 1) div 2"))
    upper = value_at_rank(value_col, expr("total div 2 + 1"))
    return lower / 2 + upper / 2


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    count: str | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Return each group's exact median as ``output_col`` and, optionally, its value ``count``.

    The input is scanned once. ``copies`` names an optional column of frequency weights.
    """
    weight = col(copies) if copies else lit(1)
    result_cols = [*keys, count or "_count", output_col]
    if is_small(df):
        return (
            _single_stage_medians(df, keys, value_col, weight)
            .toDF(*result_cols)
            .drop("_count")
        )
    value_counts = materialize(_value_counts(df, keys, value_col, weight))
    is_hot = in_hot_group(value_counts, keys)
    small_group_medians = _single_stage_medians(
        value_counts.filter(~is_hot), keys, value_col, col("copies")
    )
    ranked = _rank_value_counts(value_counts.filter(is_hot), keys, value_col)
    hot_group_medians = ranked.groupBy(*keys).agg(F.sum("copies"), median_of(value_col))
    return (
        small_group_medians.union(hot_group_medians).toDF(*result_cols).drop("_count")
    )


def _single_stage_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column
) -> DataFrame:
    groups = df.filter(isnotnull(value_col)).groupBy(*keys)
    return groups.agg(F.sum(weight), percentile(value_col, 0.5, weight))


def _value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column
) -> DataFrame:
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.sum(weight).alias("copies"))
    )


def _rank_value_counts(
    value_counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    ranked = with_running_aggregate(
        value_counts, keys, [value_col], value_band(value_col), F.sum, col("copies")
    )
    return ranked.select(
        *keys, value_col, "copies", zeroifnull("before").alias("below"), "total"
    )
