"""Entity resolution for spelling variants of hotel names within a city.

Hotels are identified only by name, so any change in case, accents or spelling splits their history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    negative,
    nullif,
    struct,
)

from staymart.functions.conditions import all_not_null
from staymart.functions.names import fold_name
from staymart.operators.components import connected_components
from staymart.operators.joins import join_lookup
from staymart.operators.spelling import (
    edit_distance_within_one,
    one_edit_links,
    one_edit_pairs,
)
from staymart.schemas import HOTEL_NATURAL_KEY
from staymart.scratch import materialize
from staymart.vocabulary import UNNAMED


def spelling_groups(staging: DataFrame) -> DataFrame:
    """Map each name to its most frequent variant that differs only in case, accents or spacing."""
    # Names that normalize to "" are grouped by their raw value. They contain no letters, so they
    # cannot collide with a normalized name.
    group_key = coalesce(nullif("folded_name", lit("")), "hotel_name")
    names = _distinct_names(staging).withColumn("group", group_key)
    groups = names.groupBy("city", "group").agg(
        count("*").alias("spellings"), _most_frequent_name().alias("preferred_name")
    )
    return join_lookup(names, groups, ["city", "group"]).select(
        *HOTEL_NATURAL_KEY, "offers", "folded_name", "spellings", "preferred_name"
    )


def similar_names(staging: DataFrame) -> DataFrame:
    """Return pairs of names whose normalized forms have an edit distance of 0 or 1."""
    names = _distinct_names(staging).filter(_is_comparable())
    forms = _normalized_forms(names)
    normalized_names = materialize(_with_normalized_form(names, forms))
    exact_pairs = forms.filter(col("spellings") > 1).selectExpr("id AS a", "id AS b")
    pairs = materialize(exact_pairs.unionByName(one_edit_pairs(forms, ["city"])))
    for side in "ab":
        name_lookup = normalized_names.selectExpr(
            f"id AS {side}",
            f"city AS city_{side}",
            f"hotel_name AS name_{side}",
            f"text AS text_{side}",
        )
        pairs = join_lookup(pairs, name_lookup, [side])
    is_canonical_pair = (col("a") != col("b")) | (col("name_a") < col("name_b"))
    distance = edit_distance_within_one("text_a", "text_b")
    return pairs.filter(is_canonical_pair & (distance >= 0)).select(
        col("city_a").alias("city"),
        least("name_a", "name_b").alias("name_a"),
        greatest("name_a", "name_b").alias("name_b"),
        distance.alias("distance"),
    )


def identity_clusters(staging: DataFrame) -> DataFrame:
    """Assign each name to a cluster: its connected component in the graph of similar names."""
    names = _distinct_names(staging)
    comparable_names = names.filter(_is_comparable())
    forms = _normalized_forms(comparable_names)
    components = connected_components(one_edit_links(forms, ["city"])).toDF(
        "id", "component"
    )
    clustered_forms = forms.join(components, "id", "left").select(
        "city", "text", coalesce("component", "id").alias("id")
    )
    singletons = names.filter(~_is_comparable()).withColumnRenamed("name_id", "id")
    member_columns = [*HOTEL_NATURAL_KEY, "offers", "id"]
    members = materialize(
        _with_normalized_form(comparable_names, clustered_forms)
        .select(*member_columns)
        .unionByName(singletons.select(*member_columns))
    )
    clusters = members.groupBy("id").agg(
        _most_frequent_name().alias("cluster_name"),
        count("*").alias("cluster_size"),
        F.sum("offers").alias("cluster_offers"),
    )
    return join_lookup(members, clusters, ["id"]).drop("id", "offers")


def surviving_keys(hotels: DataFrame, staging: DataFrame) -> DataFrame:
    """Map each hotel dimension row to its cluster's lowest surrogate key and canonical name.

    Grouping facts by ``surviving_key`` merges histories split by spelling variants. Each dimension
    row counts as one offer, so hotels that are no longer in staging are clustered too.
    """
    names = staging.select(*HOTEL_NATURAL_KEY).unionByName(
        hotels.select(*HOTEL_NATURAL_KEY)
    )
    clusters = materialize(
        identity_clusters(names).select(*HOTEL_NATURAL_KEY, "cluster_name")
    )
    members = materialize(
        join_lookup(
            hotels.select("hotel_key", *HOTEL_NATURAL_KEY),
            clusters,
            HOTEL_NATURAL_KEY,
            "left",
        )
    )
    cluster_key = ["city", "cluster_name"]
    min_keys = members.groupBy(*cluster_key).agg(F.min("hotel_key").alias("lowest_key"))
    return join_lookup(members, min_keys, cluster_key, "left").select(
        "hotel_key",
        *HOTEL_NATURAL_KEY,
        coalesce("lowest_key", "hotel_key").alias("surviving_key"),
        coalesce("cluster_name", "hotel_name").alias("surviving_name"),
    )


def _distinct_names(staging: DataFrame) -> DataFrame:
    """Return distinct names with offer counts and normalized forms, materialized for stable IDs."""
    names = (
        staging.filter(all_not_null(*HOTEL_NATURAL_KEY))
        .groupBy(*HOTEL_NATURAL_KEY)
        .agg(count("*").alias("offers"))
    )
    derived_columns = {
        "folded_name": fold_name("hotel_name"),
        "name_id": monotonically_increasing_id(),
    }
    return materialize(names.withColumns(derived_columns))


def _is_comparable() -> Column:
    return (col("hotel_name") != UNNAMED) & (col("folded_name") != "")


def _normalized_forms(names: DataFrame) -> DataFrame:
    """Return each city's distinct normalized names as ``text``, keyed by their lowest ``name_id``."""
    grouped_names = names.groupBy("city", col("folded_name").alias("text"))
    return grouped_names.agg(
        F.min("name_id").alias("id"), count("*").alias("spellings")
    )


def _with_normalized_form(names: DataFrame, forms: DataFrame) -> DataFrame:
    return join_lookup(
        names.withColumnRenamed("folded_name", "text"), forms, ["city", "text"]
    )


def _most_frequent_name() -> Column:
    return min_by("hotel_name", struct(negative("offers"), "hotel_name"))
