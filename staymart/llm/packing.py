"""Best-fit bin packing of pieces into training sequences, using hierarchical residual packing.

Pieces are hash-partitioned into groups of bounded size, each packed by best-fit decreasing. Nearly
full bins are final. Underfilled bins become the items of the next level, where they are regrouped
and packed again, until one group remains or no more bins can be merged.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from staymart.llm.frames import stored_job
from staymart.schemas import get_unique_column_name
from staymart.scratch import materialize


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    fill_threshold: float = 0.99,
    group_items: int = 20_000,
) -> DataFrame:
    """Pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. It is final once its
    fill ratio reaches ``fill_threshold``. A task packs about ``group_items`` items at a time. Every
    row is assigned once, including duplicates, and ties in length are broken by input order. Other
    columns pass through, but existing ``sequence_id`` and ``offset`` columns are replaced. Raises
    ``ValueError`` if a length is null, below 1 or above the capacity.
    """
    pieces = pieces.drop("sequence_id", "offset")
    id_col = get_unique_column_name("item", pieces)
    with_ids = materialize(pieces.withColumn(id_col, monotonically_increasing_id()))
    items = with_ids.select(col(id_col).alias("item"), col("length").cast("long"))
    assignments = _assign_bins(
        items, capacity, math.ceil(fill_threshold * capacity), group_items
    )
    return with_ids.join(
        assignments.toDF(id_col, "sequence_id", "offset"), id_col
    ).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``length``, ``ids`` and ``pieces``.

    ``pieces`` lists each piece's ``offset``, ``doc_id`` and ``piece``, which are needed to build an
    attention mask.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "piece", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bin_ids, offsets = [], []
    for item_index, length in enumerate(lengths):
        fit_index = bisect_left(free_sizes, length)
        free_size, bin_id = capacity, item_index
        if fit_index < len(free_sizes):
            free_size = free_sizes[fit_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[fit_index]
        bin_ids.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bin_ids, offsets


@stored_job
def _assign_bins(
    items: DataFrame, capacity: int, full: int, group_items: int
) -> DataFrame:
    """Return each ``item`` with its final ``bin`` and its ``offset`` within that bin."""
    has_valid_length = col("length").between(1, capacity)
    n_items, n_valid = items.agg(count("*"), count_if(has_valid_length)).first()
    if n_valid < n_items:
        raise ValueError(
            f"{n_items - n_valid} pieces have no length from 1 to {capacity}"
        )
    levels = []
    while True:
        n_groups = max(math.ceil(n_items / group_items), 1)
        levels.append(materialize(_pack_level(items, n_groups, len(levels), capacity)))
        underfilled_bins = levels[-1].filter(
            (col("offset") == 0) & (col("filled") < full)
        )
        items = underfilled_bins.select(
            col("bin").alias("item"), col("filled").alias("length")
        )
        n_remaining, min_length = items.agg(count("*"), F.min("length")).first()
        if (
            n_groups == 1
            or n_remaining < 2
            or 2 * min_length > capacity
            or n_remaining == n_items
        ):
            break
        n_items = n_remaining

    assignments = levels.pop().select("item", "bin", "offset")
    for level in reversed(levels):
        joined = level.join(assignments.toDF("bin", "merged", "shift"), "bin", "left")
        offset = col("offset") + coalesce("shift", lit(0))
        assignments = joined.select("item", coalesce("merged", "bin"), offset).toDF(
            *assignments.columns
        )
    return assignments


def _pack_level(
    items: DataFrame, n_groups: int, level: int, capacity: int
) -> DataFrame:
    """Hash items into groups and pack each independently. A bin's id is that of its first item."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids = np.asarray(group["item"])
        lengths = np.asarray(group["length"])
        bins, offsets = pack_best_fit(lengths.tolist(), capacity)
        filled = np.bincount(bins, lengths).astype(np.int64)[bins]
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bins],
                "offset": offsets,
                "filled": filled,
            }
        )

    with_groups = items.withColumn(
        "group", pmod(xxhash64(lit(level), "item"), lit(n_groups))
    )
    return with_groups.groupBy("group").applyInArrow(
        pack_group, "item long, bin long, offset long, filled long"
    )
