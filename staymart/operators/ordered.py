"""Window functions for groups that are too large for one task.

A plain window sorts a whole group in one task. These operators split each group into *bands*,
contiguous ranges of the sort key such as hourly buckets, and process the bands in parallel. Only a
few rows per band are ever shuffled to a common task.

A band expression must be non-decreasing in the sort order. A group that is known to be small can
use a null band for all its rows; it is then processed unsplit, at the cost of a plain window.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    floor,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    log1p,
    signum,
    struct,
    unix_seconds,
    when,
)

from staymart.operators.sizes import in_hot_group

# A numeric band spans 1/128 of its value. The 64-bit integer range has about 11,000 bands.
BAND_RESOLUTION = 128
# A time band spans 15 minutes. A year has about 35,000 bands.
BAND_SECONDS = 900


def value_band(value: Column | str) -> Column:
    """Return the band of a number, on a log scale so that the range need not be known."""
    number = (col(value) if isinstance(value, str) else value).cast("double")
    return _to_band(signum(number) * log1p(F.abs(number)) * BAND_RESOLUTION)


def time_band(time: Column | str) -> Column:
    """Return the band of a timestamp."""
    return _to_band(unix_seconds(time) / BAND_SECONDS)


def hot_time_band(df: DataFrame, keys: Sequence[str], time: str) -> Column:
    """Return the time band for rows in the hot groups of ``df``, and null for all other rows."""
    return when(in_hot_group(df, keys), time_band(time))


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    band: Column,
    agg_func: Callable[[str], Column],
    value: Column,
) -> DataFrame:
    """Add ``before``, the aggregate of ``value`` over the group's preceding rows, and ``total``.

    ``before`` is null in a group's first row; ``total`` covers the whole group. ``agg_func`` must
    be able to merge its own partial results, as ``F.sum``, ``F.min`` and ``F.max`` can.
    """
    banded = df.withColumns({"_band": band, "_value": value})
    group_window = Window.partitionBy(*keys).orderBy("_band")
    # Prepend a carry row to each band, holding the aggregate of all preceding bands.
    carry_rows = (
        banded.filter(isnotnull("_band"))
        .groupBy(*keys, "_band")
        .agg(agg_func("_value").alias("_value"))
        .select(
            *keys,
            "_band",
            agg_func("_value").over(_preceding_frame(group_window)).alias("_value"),
            agg_func("_value").over(_unbounded_frame(group_window)).alias("_total"),
            lit(True).alias("_carry"),
        )
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy(
        desc_nulls_last("_carry"), *order_by
    )
    before = agg_func("_value").over(_preceding_frame(band_window))
    total = coalesce(
        *(
            agg_func(name).over(_unbounded_frame(band_window))
            for name in ("_total", "_value")
        )
    )
    return (
        banded.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns({"before": before, "total": total})
        .filter(isnull("_carry"))
        .drop("_band", "_value", "_total", "_carry")
    )


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    band: Column,
    neighbours: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add lag and lead columns. ``order_by`` must be unique within a group.

    ``neighbours`` maps each new column to a source column and an offset, -1 for the previous row.
    """
    max_offset = max(abs(offset) for _, offset in neighbours.values())
    band_window = Window.partitionBy(*keys, "_band").orderBy(order_by)
    row_number = F.row_number().over(band_window)
    within_band_df = df.withColumn("_band", band).withColumns(
        {
            "_earlier": row_number - 1,
            "_later": count("*").over(_unbounded_frame(band_window)) - row_number,
            **{
                name: lead(*source).over(band_window)
                for name, source in neighbours.items()
            },
        }
    )
    # A neighbour in another band is near its boundary, so only boundary rows need a shared window.
    is_interior = least("_earlier", "_later") >= max_offset
    boundary_window = Window.partitionBy(*keys, "_interior_band").orderBy(order_by)
    resolved_cols = {
        name: when(
            col("_later" if offset > 0 else "_earlier") >= abs(offset), col(name)
        ).otherwise(lead(column, offset).over(boundary_window))
        for name, (column, offset) in neighbours.items()
    }
    cross_band_df = (
        within_band_df.filter(isnotnull("_band"))
        .withColumn("_interior_band", when(is_interior, col("_band")))
        .withColumns(resolved_cols)
    )
    output_cols = [*df.columns, *neighbours]
    return (
        within_band_df.filter(isnull("_band"))
        .select(output_cols)
        .union(cross_band_df.select(output_cols))
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    as_of: Column,
    valid_from: str,
    band_func: Callable[[str], Column],
) -> DataFrame:
    """Join each row to its group's latest ``history`` row with ``valid_from`` <= ``as_of``.

    Unmatched rows get nulls. Both sides are unioned and sorted, which avoids a range join.
    """
    history_cols = [name for name in history.columns if name not in keys]
    entry = struct(valid_from, *(name for name in history_cols if name != valid_from))
    history_entries = history.select(
        *keys, col(valid_from).alias("_at"), entry.alias("_entry")
    )
    merged = df.withColumn("_at", as_of).unionByName(
        history_entries, allowMissingColumns=True
    )
    order_by = ["_at", isnull("_entry")]
    return (
        with_running_aggregate(
            merged, keys, order_by, band_func("_at"), F.max, col("_entry")
        )
        .filter(isnull("_entry"))
        .select(*df.columns, *(f"before.{name}" for name in history_cols))
    )


def _to_band(position: Column) -> Column:
    # A non-nullable band lets Spark compute the data rows and the carry rows from a single scan.
    return coalesce(floor(position), lit(0))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
