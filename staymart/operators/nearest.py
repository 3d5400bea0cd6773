"""Exact one-dimensional nearest neighbours, using a sort instead of pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    posexplode,
    sequence,
    some,
    sort_array,
    struct,
    transform,
)

from staymart.operators.joins import join_lookup
from staymart.operators.ordered import value_band, with_lag_lead
from staymart.operators.picking import top_per_group
from staymart.scratch import materialize


def nearest_peers(
    items: DataFrame, keys: Sequence[str], tolerance: int, count: int
) -> DataFrame:
    """Return the ``count`` peers closest in value to each item; ties go to the lower id.

    ``items`` has the keys, a unique ``id``, an integer ``level`` and a ``value``, all non-null.
    Peers are the other items with the same keys and a level at most ``tolerance`` away. The result
    has ``id``, ``place``, ``peer`` and ``gap``.
    """
    point_keys = [*keys, "level", "value"]
    # Among equal values only the lowest ids can qualify. Keep one extra to cover a self-match.
    eligible_items = top_per_group(items, point_keys, ["id"], count + 1)
    # Each item is a candidate on every level within tolerance, but a query point only on its own.
    level_offset = explode(sequence(lit(-tolerance), lit(tolerance)))
    lowest_ids = F.slice(sort_array(collect_list("id")), 1, count + 1)
    points = (
        eligible_items.withColumn("shift", level_offset)
        .groupBy(*keys, (col("level") + col("shift")).alias("level"), "value")
        .agg(
            struct("value", lowest_ids.alias("ids")).alias("here"),
            some(col("shift") == 0).alias("asks"),
        )
    )

    # Every point has at least one item, so the nearest peers are within ``count`` points each way.
    offsets = [offset for offset in range(-count, count + 1) if offset]
    neighbours = {f"around_{n}": ("here", offset) for n, offset in enumerate(offsets)}
    with_neighbours = with_lag_lead(
        points, [*keys, "level"], "value", value_band("value"), neighbours
    )
    candidates = transform(
        array_compact(array("here", *neighbours)),
        lambda point: transform(
            point["ids"],
            lambda peer: struct(
                F.abs(point["value"] - col("value")).alias("gap"), peer.alias("peer")
            ),
        ),
    )
    nearest = F.slice(sort_array(flatten(candidates)), 1, count + 1)
    nearest_by_point = materialize(
        with_neighbours.filter("asks").select(*point_keys, nearest.alias("best"))
    )

    peers = F.slice(
        F.filter("best", lambda entry: entry["peer"] != col("id")), 1, count
    )
    return (
        join_lookup(items, nearest_by_point, point_keys)
        .select("id", posexplode(peers))
        .select("id", (col("pos") + 1).alias("place"), "col.peer", "col.gap")
    )
