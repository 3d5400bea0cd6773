"""Partition the sets of a similarity join into tiles of bounded size.

Each set is indexed in one *cell*, along with the other sets in its min-hash *bucket* (the ``home``
column), and probes the other cells that index a token in its prefix. A *tile* is a cell plus one
batch of the sets that probe it.

In a skewed bucket, every set is first compared with an *anchor* representative of the bucket. Sets
similar enough to the anchor form a *core*, whose links are inferred from that comparison alone.
Core members are never compared pairwise, so a large near-duplicate group costs one comparison per
set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from staymart.llm.frames import sum_column
from staymart.llm.jaccard_tile import Threshold
from staymart.operators.joins import join_lookup
from staymart.operators.picking import top_per_group
from staymart.scratch import materialize

# Token budget per cell and per batch of probing sets. Bounds a tile's memory use and run time.
MAX_CELL_LOAD = 500_000
# Fixed cost added to each set's token count, so that a cell does not hold too many short sets.
SET_OVERHEAD = 200
# Buckets covered by each anchor: a near duplicate missing the min-hash token lands in the next one.
BUCKETS_PER_ANCHOR = 16
# Number of a bucket's most typical sets used to build its anchor. Links do not depend on the anchor.
ANCHOR_SAMPLE_SIZE = 15
NO_CORE = -1


def order_by_rarity(families: DataFrame, threshold: Threshold) -> DataFrame:
    """Return the families that could match another, with shared ``tokens`` sorted rarest first.

    ``home`` is a min-hash of the set's most frequent tokens, which near duplicates tend to share.
    """
    exploded = families.select("id", explode("shared").alias("token"))
    token_counts = materialize(
        exploded.groupBy("token").count().filter(col("count") > 1)
    )
    with_counts = join_lookup(exploded, token_counts, ["token"], count="count")
    sorted_tokens = with_counts.groupBy("id").agg(
        sort_array(collect_list(struct("count", "token")))["token"].alias("tokens"),
        F.sum(log("count")).alias("typicality"),
    )
    min_overlap = _ceil_size_fraction(threshold.above, threshold.below).cast("int")
    sets = sorted_tokens.join(families.select("id", "size", "weight"), "id")
    return sets.filter(size("tokens") >= min_overlap).withColumns(
        {
            "typicality": col("typicality") / col("size"),
            "home": array_min(F.slice("tokens", -min_overlap, min_overlap)),
            "load": size("tokens") + SET_OVERHEAD,
        }
    )


def assign_cells(
    sets: DataFrame, threshold: Threshold, cell_load: int, cliques: bool
) -> DataFrame:
    """Assign each set a ``cell``, a ``core`` and the total weight of that core's other sets.

    Skewed buckets are split and small ones are combined. With ``cliques``, all sets in a core match
    pairwise; otherwise they only need to match its most typical set, which allows larger cores.
    """
    anchors = materialize(_anchors_by_bucket(_select_anchors(sets, cell_load, cliques)))
    matching_anchors = F.filter(
        "anchors", lambda anchor: _is_core_member(anchor, threshold, cliques)
    )
    with_anchors = (
        join_lookup(sets, anchors, ["home"], "left")
        .withColumn("centre", get(matching_anchors, 0)["home"])
        .withColumns(
            {"home": coalesce("centre", "home"), "central": isnotnull("centre")}
        )
    )
    bucket_stats = materialize(
        with_anchors.groupBy("home", "central")
        .agg(
            _num_splits(cell_load),
            _is_overloaded(cell_load),
            F.min("id").alias("first"),
            F.sum("weight").alias("crowd"),
        )
        .filter(col("central") | col("crowded"))
    )

    parallelism = sets.sparkSession.sparkContext.defaultParallelism
    num_shared_cells = max(2 * sum_column(sets, col("load")) // cell_load, parallelism)
    dedicated_cell = xxhash64("home", "central", _split_index("cell"))
    assigned = join_lookup(
        with_anchors.drop("anchors"), bucket_stats, ["home", "central"], "left"
    ).select(
        *("id", "size", "weight", "tokens", "home", "load"),
        when(isnull("parts"), pmod("home", lit(num_shared_cells)))
        .otherwise(dedicated_cell)
        .alias("cell"),
        when(col("central"), col("first")).otherwise(NO_CORE).alias("core"),
        when(col("central"), col("crowd") - col("weight")).alias("core_links"),
    )
    return materialize(assigned)


def tiles(sets: DataFrame, threshold: Threshold, cell_load: int) -> DataFrame:
    """Return the sets in each (``cell``, ``batch``), flagged ``indexed``, ``probing`` or both."""
    probes = join_lookup(
        sets.drop("cell"), materialize(_find_probe_cells(sets, threshold)), ["id"]
    )
    batch_counts = materialize(probes.groupBy("cell").agg(_num_splits(cell_load)))
    probe_side = join_lookup(probes, batch_counts, ["cell"]).withColumns(
        {"batch": _split_index("batch"), "indexed": lit(False), "probing": lit(True)}
    )
    batch_ids = sequence(lit(0), coalesce("parts", lit(1)) - 1)
    has_no_core = col("core") == NO_CORE
    index_side = (
        join_lookup(sets, batch_counts, ["cell"], "left")
        .filter(has_no_core | col("parts").isNotNull())
        .withColumn("batch", explode(batch_ids))
        .withColumn("indexed", lit(True))
        .withColumn("probing", has_no_core & (col("batch") == _split_index("batch")))
    )
    return index_side.unionByName(probe_side).drop(
        "parts", "load", "core", "core_links"
    )


def _select_anchors(sets: DataFrame, cell_load: int, cliques: bool) -> DataFrame:
    """Select an anchor per skewed bucket: a sample's majority tokens, or the most typical set."""
    buckets = sets.groupBy("home").agg(
        _is_overloaded(cell_load),
        count("*").alias("sets"),
        max_by("id", "typicality").alias("id"),
    )
    skewed_buckets = materialize(buckets.filter("crowded").drop("crowded"))
    if not cliques:
        return skewed_buckets.join(sets.select("id", "size", "tokens"), "id")
    members = join_lookup(sets, skewed_buckets.drop("id"), ["home"], count="sets")
    sample = top_per_group(
        members, ["home"], [desc("typicality"), "id"], ANCHOR_SAMPLE_SIZE
    )
    sample_tokens = sample.select("home", "sets", explode("tokens").alias("token"))
    is_majority = 2 * col("count") > least("sets", lit(ANCHOR_SAMPLE_SIZE))
    majority_tokens = (
        sample_tokens.groupBy(*sample_tokens.columns).count().filter(is_majority)
    )
    return majority_tokens.groupBy("home", "sets").agg(
        collect_list("token").alias("tokens")
    )


def _anchors_by_bucket(anchors: DataFrame) -> DataFrame:
    """List each bucket's ``anchors``: that of the largest bucket with its token, then its own."""
    lowest_tokens = F.slice(sort_array("tokens"), 1, BUCKETS_PER_ANCHOR)
    buckets = explode(array_union(lowest_tokens, array("home")))
    candidates = anchors.select(struct("*").alias("anchor"), buckets.alias("home"))
    largest = max_by("anchor", struct("anchor.sets", "anchor.home"))
    own = max_by("anchor", col("anchor.home") == col("home"))
    return candidates.groupBy("home").agg(
        array_distinct(array(largest, own)).alias("anchors")
    )


def _is_core_member(anchor: Column, threshold: Threshold, cliques: bool) -> Column:
    numer = threshold.above
    denom = threshold.above + threshold.below
    overlap = size(array_intersect("tokens", anchor["tokens"])).cast("long")
    if cliques:
        # Two sets overlap by at least the sum of their overlaps with the anchor minus its size.
        # Each set must contribute its half of the overlap required for a match.
        return (2 * overlap - size(anchor["tokens"])) * denom >= 2 * numer * col("size")
    is_match = overlap * denom >= numer * (col("size") + anchor["size"])
    return is_match | (col("id") == anchor["id"])


def _find_probe_cells(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Pair each ``id`` with every other ``cell`` that passes the prefix and size filters.

    The join is between cells rather than individual sets, and skips pairs within the same core.
    """
    numer = threshold.above
    denom = threshold.above + threshold.below
    index_tokens = sets.withColumn(
        "token", explode(_prefix(_ceil_size_fraction(2 * numer, denom)))
    )
    index_cols = col("core").alias("host_core"), col("cell").alias("host")
    index_side = index_tokens.groupBy("token", *index_cols).agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    min_size = _ceil_size_fraction(numer, threshold.below)
    # Drop the token arrays before the aggregation, which would spill a copy with every row.
    prefixes = sets.withColumns({"listed": size("tokens"), "tokens": _prefix(min_size)})
    probe_tokens = prefixes.select(
        "*", posexplode("tokens").alias("place", "token")
    ).drop("tokens")
    max_size = least("size", expr(f"(listed - place) * {denom}L div {numer} - size"))
    probe_side = probe_tokens.groupBy("token", "core", "cell").agg(
        collect_list(struct("id", max_size.alias("most"))).alias("seekers"),
        F.min(min_size).alias("least"),
    )
    cell_pairs = (
        probe_side.join(index_side.select("token", "host_core").distinct(), "token")
        .filter((col("core") != col("host_core")) | (col("core") == NO_CORE))
        .join(index_side, ["token", "host_core"])
        .filter((col("cell") != col("host")) & (col("largest") >= col("least")))
    )
    eligible_ids = F.filter("seekers", lambda probe: probe["most"] >= col("smallest"))[
        "id"
    ]
    probe_ids = array_distinct(flatten(collect_list(eligible_ids)))
    probes = cell_pairs.groupBy("cell", "host").agg(probe_ids.alias("ids"))
    return probes.select(col("host").alias("cell"), explode("ids").alias("id"))


def _ceil_size_fraction(numer: int, denom: int) -> Column:
    """Compute ``ceil(size * numer / denom)`` using integer arithmetic."""
    return expr(f"(size * {numer} + {denom - 1}) div {denom}")


def _prefix(min_overlap: Column) -> Column:
    """Return the token prefix that any overlap of ``min_overlap`` tokens must intersect."""
    length = greatest(size("tokens") - min_overlap + 1, lit(0))
    return F.slice("tokens", 1, length.cast("int"))


def _is_overloaded(cell_load: int) -> Column:
    """Build the ``crowded`` aggregate: whether a group of sets is too large to share a cell."""
    return (F.sum("load") > cell_load / 4).alias("crowded")


def _num_splits(cell_load: int) -> Column:
    """Build the ``parts`` aggregate: the number of splits a group of sets requires."""
    return least(ceil(F.sum("load") / cell_load), count("*")).alias("parts")


def _split_index(seed: str) -> Column:
    return pmod(xxhash64(lit(seed), "id"), coalesce("parts", lit(1)))
