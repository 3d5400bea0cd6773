"""Exact top-k item co-occurrence, without generating all item pairs of large baskets.

Small baskets yield a bounded number of pairs per item, so those pairs are counted directly.
Items with the same set of large baskets form an *item group* (the ``crowd`` column). Its members
have identical large-basket counts, so these are computed once per group, and only the lowest few
members can reach the top k on those counts alone. A basket containing every item therefore forms
a single group and takes linear time. When large baskets overlap at random, counting is quadratic
in the number of groups, but only each group's top candidates are kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from staymart.functions.hashing import DIGEST_COLUMNS
from staymart.operators.joins import join_lookup
from staymart.operators.picking import top_per_group
from staymart.scratch import materialize

MAX_SMALL_BASKET_SIZE = 64


def top_cooccurring_items(
    basket_items: DataFrame, k: int, max_small_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return the ``k`` items sharing the most baskets with each item; ties go to the lower item.

    ``basket_items`` has distinct (``basket``, ``item``) rows. The result has ``item``, ``place``,
    ``other`` and ``shared``, and does not depend on ``max_small_size``.
    """
    basket_items = materialize(basket_items)
    large_baskets = (
        basket_items.groupBy("basket").count().filter(col("count") > max_small_size)
    )
    small_basket_items = join_lookup(basket_items, large_baskets, ["basket"], "anti")
    large_basket_items = join_lookup(basket_items, large_baskets, ["basket"], "semi")

    item_groups = materialize(_build_item_groups(large_basket_items))
    representatives = item_groups.filter(col("item") == col("crowd")).select("item")
    group_baskets = join_lookup(
        large_basket_items, representatives, ["item"]
    ).withColumnRenamed("item", "crowd")
    group_baskets = materialize(group_baskets)
    top_by_group = materialize(
        _top_large_basket_candidates(
            item_groups, _group_cooccurrences(group_baskets, max_small_size), k
        )
    )

    item_lists = small_basket_items.groupBy("basket").agg(
        collect_list("item").alias("roster")
    )
    small_basket_pairs = item_lists.select(
        explode("roster").alias("item"), "roster"
    ).select("item", explode("roster").alias("other"), lit(1).alias("in_small"))
    large_basket_pairs = join_lookup(item_groups, top_by_group, ["crowd"]).select(
        "item", "other", "in_large"
    )
    candidates = materialize(
        small_basket_pairs.unionByName(large_basket_pairs, allowMissingColumns=True)
        .filter(col("item") != col("other"))
        .groupBy("item", "other")
        .agg(count("in_small").alias("in_small"), F.max("in_large").alias("in_large"))
    )
    thresholds = top_by_group.filter(col("place") == k + 1).selectExpr(
        "crowd", "in_large AS floor"
    )
    unresolved_pairs = candidates.filter(isnull("in_large"))
    extra_counts = _large_basket_cooccurrences(
        unresolved_pairs, item_groups, thresholds, group_baskets
    )
    known_counts = candidates.selectExpr(
        "item", "other", "in_small + coalesce(in_large, 0) AS shared"
    )
    pairs = known_counts.unionByName(extra_counts).groupBy("item", "other")
    pair_counts = pairs.agg(F.sum("shared").alias("shared"))
    return top_per_group(pair_counts, ["item"], [desc("shared"), "other"], k)


def _build_item_groups(large_basket_items: DataFrame) -> DataFrame:
    """Return each item's number of large ``baskets`` and its group's lowest item as ``crowd``."""
    digests = [
        bit_xor(xxhash64(lit(name), "basket")).alias(name) for name in DIGEST_COLUMNS
    ]
    signatures = materialize(
        large_basket_items.groupBy("item").agg(*digests, count("*").alias("baskets"))
    )
    group_ids = signatures.groupBy(*DIGEST_COLUMNS).agg(F.min("item").alias("crowd"))
    return join_lookup(signatures, group_ids, DIGEST_COLUMNS).select(
        "item", "crowd", "baskets"
    )


def _group_cooccurrences(group_baskets: DataFrame, tile_size: int) -> DataFrame:
    """Count the large baskets shared by each pair of item groups.

    Each basket's groups are split into tiles of about ``tile_size`` to parallelize the self-join.
    """
    tile_counts = group_baskets.groupBy("basket").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiled = join_lookup(group_baskets, tile_counts, ["basket"])
    tile_id = pmod(xxhash64("crowd"), "tiles")
    all_tile_ids = explode(sequence(lit(0), col("tiles") - 1))
    left = tiled.select("basket", tile_id.alias("tile"), "crowd")
    right = tiled.select(
        "basket", all_tile_ids.alias("tile"), col("crowd").alias("other_crowd")
    )
    # The join's output is far larger than its input, so a broadcast would use too few tasks.
    group_pairs = left.hint("merge").join(right, ["basket", "tile"])
    return group_pairs.groupBy("crowd", "other_crowd").agg(count("*").alias("in_large"))


def _top_large_basket_candidates(
    item_groups: DataFrame, group_pair_counts: DataFrame, k: int
) -> DataFrame:
    """Return each group's top ``k`` items by large-basket count, plus one to cover a self-match."""
    top_groups = top_per_group(
        group_pair_counts, ["crowd"], [desc("in_large"), "other_crowd"], k + 1
    )
    other_items = item_groups.selectExpr("item AS other", "crowd AS other_crowd")
    lowest_items = top_per_group(other_items, ["other_crowd"], ["other"], k + 1).drop(
        "place"
    )
    candidates = join_lookup(
        materialize(top_groups.drop("place")), lowest_items, ["other_crowd"]
    )
    return top_per_group(candidates, ["crowd"], [desc("in_large"), "other"], k + 1)


def _large_basket_cooccurrences(
    pairs: DataFrame,
    item_groups: DataFrame,
    thresholds: DataFrame,
    group_baskets: DataFrame,
) -> DataFrame:
    """Return a row per pair and shared large basket, pruning pairs that cannot reach the top k.

    A pair's shared baskets are a subset of its rarer item's baskets, so only those are looked up.
    """
    pairs = join_lookup(pairs, item_groups, ["item"])
    pairs = join_lookup(
        pairs, item_groups.toDF("other", "other_crowd", "other_baskets"), ["other"]
    )
    upper_bound = col("in_small") + least("baskets", "other_baskets")
    candidates = join_lookup(pairs, thresholds, ["crowd"], "left").filter(
        upper_bound >= zeroifnull("floor")
    )
    item_is_rarer = col("baskets") <= col("other_baskets")
    ordered_groups = when(item_is_rarer, array("crowd", "other_crowd"))
    ordered_groups = ordered_groups.otherwise(array("other_crowd", "crowd"))
    probes = candidates.select(
        "item",
        "other",
        ordered_groups[0].alias("rarer"),
        ordered_groups[1].alias("crowd"),
    )
    probe_baskets = join_lookup(
        probes, group_baskets.withColumnRenamed("crowd", "rarer"), ["rarer"]
    )
    shared_baskets = join_lookup(
        probe_baskets, group_baskets, ["crowd", "basket"], "semi"
    )
    return shared_baskets.select("item", "other", lit(1).alias("shared"))
