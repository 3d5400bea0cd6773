"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration shrinks the graph by a constant factor, so even a long chain takes O(log n) of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from staymart.operators.joins import join_lookup
from staymart.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, a member's id."""
    edges = materialize(edges.select("a", "b"))
    leader_mappings = []
    while not edges.isEmpty():
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))
    if not leader_mappings:
        return edges.toDF("node", "component")

    labels = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        joined = join_lookup(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader: whichever of it and its neighbours has the lowest seeded hash."""
    hashed = (
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("end"))
        for endpoint in "ab"
    )
    min_endpoint = least(*hashed)
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first")["end"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in "ab":
        edges = join_lookup(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    leader_cols = ["leader_a", "leader_b"]
    contracted = edges.select(
        least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b")
    )
    return contracted.filter(col("a") != col("b")).distinct()
