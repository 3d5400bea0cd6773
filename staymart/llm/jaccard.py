"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal based on it.

1. Shingles that occur once are counted and dropped. Most documents have too few left to match.
2. Documents with the same set size and remaining shingles are collapsed into a *family*, which is
   joined once. This handles any number of exact duplicates, or of templated documents that differ
   only in a serial number.
3. Each family's shingles are sorted by ascending frequency, and :mod:`staymart.llm.jaccard_cells`
   partitions the families into tiles of bounded size, co-locating similar ones.
4. :mod:`staymart.llm.jaccard_tile` joins each tile using set-relation skipping.
5. The per-tile groups are merged into connected components.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from staymart.llm.frames import row_key, stored_job
from staymart.llm.jaccard_cells import (
    MAX_CELL_LOAD,
    order_by_rarity,
    assign_cells,
    tiles,
)
from staymart.llm.jaccard_tile import LINK_SCHEMA, Threshold, join_tile
from staymart.llm.shingles import shared_shingles
from staymart.operators.components import connected_components
from staymart.operators.joins import join_lookup
from staymart.schemas import get_unique_column_name
from staymart.scratch import materialize


@stored_job
def jaccard_groups(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
    cell_load: int = MAX_CELL_LOAD,
) -> DataFrame:
    """Link documents whose shingle sets meet ``similarity``, and find the connected components.

    Text is split on ASCII whitespace, with A to Z lowercased. A shingle set holds the distinct
    sequences of ``words`` consecutive words as 64-bit hashes; a shorter text is a single shingle.
    The threshold is inclusive. A text that is null or has no words has an empty set and no links.

    Returns one row per input row, with only these columns: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in the component; null only if all ids are null), ``n_links``
    (the number of other matching rows, including duplicates), ``is_first`` and ``row_key``.
    ``is_first`` flags one row per group and its exact duplicates; ties on id go to the lower text
    hash. Disabling ``count_links`` omits ``n_links`` and makes large near-duplicate groups cheaper.
    """
    threshold = Threshold.of(similarity)
    profiles = materialize(shared_shingles(docs, words, threshold))
    members = profiles.filter(col("family").isNotNull())
    family_counts = members.groupBy("family", "size", "shared").agg(
        count("*").alias("weight")
    )
    families = materialize(
        family_counts.withColumn("id", monotonically_increasing_id())
    )

    sets = materialize(order_by_rarity(families, threshold))
    links = _find_links(
        assign_cells(sets, threshold, cell_load, cliques=count_links),
        threshold,
        cell_load,
    )

    groups = _linked_families(families, members, _merge_tiles(links), threshold)
    grouped_members = join_lookup(members.drop("shared"), groups, ["family"], "left")
    singletons = profiles.filter(col("family").isNull()).drop("shared")
    first_key = coalesce("first", "row_key")
    return grouped_members.unionByName(singletons, allowMissingColumns=True).select(
        "row_key.doc_id",
        col("size").alias("n_shingles"),
        first_key["doc_id"].alias("component_id"),
        *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
        (first_key == col("row_key")).alias("is_first"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the first row of each :func:`jaccard_groups` group, with all its columns unchanged.

    Rows with the same id and text are deduplicated to a single row.
    """
    join_key = get_unique_column_name("row_key", docs)
    groups = jaccard_groups(docs, words, similarity, count_links=False)
    first_keys = groups.filter("is_first").select("row_key").distinct()
    deduplicated = docs.withColumn(join_key, row_key()).dropDuplicates([join_key])
    return deduplicated.join(first_keys.toDF(join_key), join_key).drop(join_key)


def _find_links(sets: DataFrame, threshold: Threshold, cell_load: int) -> DataFrame:
    """Return a set's ``id``, local ``root`` and ``links`` for each tile or core it has links in."""

    def join_group(tile: pa.Table) -> pa.Table:
        return join_tile(tile, threshold)

    tile_groups = tiles(sets, threshold, cell_load).groupBy("cell", "batch")
    core_links = sets.filter(col("core_links") > 0).select("id", "core", "core_links")
    return materialize(
        tile_groups.applyInArrow(join_group, LINK_SCHEMA).union(core_links)
    )


def _merge_tiles(links: DataFrame) -> DataFrame:
    """Return each linked family's ``id``, ``component`` and total ``links`` across all tiles."""
    totals = links.groupBy("id").agg(
        F.min("root").alias("node"), F.sum("links").alias("links")
    )
    roots = links.select("id", col("root").alias("a")).join(totals, "id")
    edges = (
        roots.select("a", col("node").alias("b"))
        .filter(col("a") != col("b"))
        .distinct()
    )
    merged = join_lookup(
        totals, materialize(connected_components(edges)), ["node"], "left"
    )
    return merged.select(
        "id", coalesce("component", "node").alias("component"), "links"
    )


def _linked_families(
    families: DataFrame, members: DataFrame, components: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return each linked ``family`` with its links per document and its group's ``first`` key."""
    overlap = size("shared").cast("long")
    members_match = (
        overlap * threshold.below >= (2 * col("size") - overlap) * threshold.above
    )
    n_links = coalesce("links", lit(0)) + when(
        members_match, col("weight") - 1
    ).otherwise(0)
    sort_key = struct(isnull("row_key.doc_id").alias("nameless"), "row_key")
    first_members = members.groupBy("family").agg(F.min(sort_key).alias("eldest"))
    linked = materialize(
        families.join(components, "id", "left")
        .withColumn("component", coalesce("component", "id"))
        .select("family", "component", n_links.alias("n_links"))
        .filter(col("n_links") > 0)
        .join(first_members, "family")
    )
    first_keys = linked.groupBy("component").agg(
        F.min("eldest")["row_key"].alias("first")
    )
    return join_lookup(linked, first_keys, ["component"]).select(
        "family", "n_links", "first"
    )
