"""Fuzzy matching of strings that differ by one insertion, deletion or substitution.

Two such strings both have the form ``prefix + x + suffix``, where x is at most one character, so
(prefix, suffix) is used as a blocking key. Each group contains only true matches, and its size is
bounded by the alphabet size, however many strings share a prefix or a suffix.

The input has the keys, a unique ``id`` and a ``text`` that is unique within the keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_xor,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from staymart.functions.hashing import DIGEST_COLUMNS, digest


def one_edit_pairs(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all id pairs ``a`` < ``b`` with equal keys and texts at edit distance 1."""
    members = _one_edit_groups(texts, keys).select(
        "ids", posexplode("ids").alias("n", "b")
    )
    return members.select(explode(F.slice("ids", 1, "n")).alias("a"), "b").distinct()


def one_edit_links(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a subset of :func:`one_edit_pairs` with equal connectivity: a star graph per group."""
    other_ids = F.slice("ids", 2, size("ids"))
    edges = _one_edit_groups(texts, keys).select(
        get("ids", 0).alias("a"), explode(other_ids).alias("b")
    )
    return edges.distinct()


def edit_distance_within_one(left_col: str, right_col: str) -> Column:
    """Return the edit distance of two string columns if it is 0 or 1, else null, in linear time."""

    def common_prefix_length(a: Column, b: Column) -> Column:
        char_matches = zip_with(
            split(a, ""), split(b, ""), lambda x, y: x.eqNullSafe(y)
        )
        return array_position(char_matches, False) - 1

    a, b = col(left_col), col(right_col)
    lengths = length(a), length(b)
    common_length = common_prefix_length(a, b) + common_prefix_length(
        reverse(a), reverse(b)
    )
    return when(a == b, 0).when(
        least(common_length, *lengths) >= greatest(*lengths) - 1, 1
    )


def _prefix_suffix_digests(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a digest of the keys, prefix and suffix for every split of each text.

    A prefix hash is the XOR of its (position, character) hashes; a suffix hash is the same with
    positions counted from the end. All splits of a text can thus be hashed in one cumulative pass.
    """
    # Append a sentinel to give the split after the last character a position.
    characters = split(concat("text", lit("$")), "").alias("characters")
    characters_df = (
        texts.repartition("id")
        .select("id", *digest(*keys), length("text").alias("size"), characters)
        .select(
            "id",
            *DIGEST_COLUMNS,
            "size",
            posexplode("characters").alias("place", "character")
        )
    )
    running_window = (
        Window.partitionBy("id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_hashes, deletion_hashes = [], []
    for digest_col in DIGEST_COLUMNS:
        prefix_char_hash = xxhash64(digest_col, "place", "character")
        suffix_char_hash = xxhash64(
            digest_col, col("place") - col("size") - 1, "character"
        )
        running_xor = bit_xor(prefix_char_hash.bitwiseXOR(suffix_char_hash)).over(
            running_window
        )
        deletion_hash = running_xor.bitwiseXOR(
            bit_xor(suffix_char_hash).over(full_window)
        ).bitwiseXOR(prefix_char_hash)
        deletion_hashes.append(deletion_hash.alias(digest_col))
        split_hashes.append(
            deletion_hash.bitwiseXOR(suffix_char_hash).alias(digest_col)
        )
    splits = characters_df.select(
        "id", array(struct(*split_hashes), struct(*deletion_hashes)).alias("cuts")
    )
    return splits.select("id", inline("cuts"))


def _one_edit_groups(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Nearly all (prefix, suffix) pairs are unique, so map-side aggregation would gain nothing.
    return (
        _prefix_suffix_digests(texts, keys)
        .repartition(*DIGEST_COLUMNS)
        .groupBy(*DIGEST_COLUMNS)
        .agg(sort_array(collect_list("id")).alias("ids"))
        .filter(size("ids") > 1)
    )
