"""Decompose the values of a sparse table into additive row and column effects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, broadcast, col, count, lit

from staymart.functions.conditions import all_not_null
from staymart.operators.joins import join_lookup
from staymart.operators.sizes import fits_broadcast
from staymart.scratch import materialize


def fit_column_effects(
    cells: DataFrame,
    row_keys: Sequence[str],
    column_keys: Sequence[str],
    value_col: str,
    iterations: int,
) -> DataFrame:
    """Fit value = row effect + column effect by alternating means; column effects start at 0.

    Returns each column's number of ``cells`` and its ``effect``. There may be many rows, but each
    should have few cells (e.g. nights per hotel). If the effects fit in a broadcast, the cells are
    shuffled once, by row key, and each iteration transfers only the effects.
    """
    cells = materialize(
        cells.select(*dict.fromkeys([*row_keys, *column_keys]), value_col)
    )
    cell_count = count("*").alias("cells")
    effects = materialize(
        cells.groupBy(*column_keys).agg(cell_count, lit(0.0).alias("effect"))
    )
    can_broadcast = fits_broadcast(effects)
    row_effect = avg(col(value_col) - col("effect")).over(Window.partitionBy(*row_keys))
    cells_by_row = cells.filter(all_not_null(*column_keys)).repartition(*row_keys)
    for _ in range(iterations):
        if can_broadcast:
            joined = cells_by_row.join(broadcast(effects), list(column_keys))
        else:
            joined = join_lookup(cells, materialize(effects), column_keys)
        residuals = joined.select(
            *column_keys, (col(value_col) - row_effect).alias("rest")
        )
        effects = residuals.groupBy(*column_keys).agg(
            cell_count, avg("rest").alias("effect")
        )
    return effects
