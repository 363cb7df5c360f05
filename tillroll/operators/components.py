"""Connected components by iterative graph contraction.

In each iteration, every node merges into the node with the lowest hash among itself and its
neighbours. Self-loops are dropped, so the graph shrinks by a constant factor in expectation and
even a long chain needs only O(log n) iterations (Boegeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). Neighbours are aggregated, never collected into lists.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from tillroll.common.scratch import materialise

# The first iterations rank by node ID, so a star centred on its lowest node contracts in one step.
_ORDERED_PASSES = 2


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the lowest node ID) and that component's ``size``.

    ``nodes`` must be unique by ``node``. ``edges`` holds undirected edges between ``a`` and ``b``.
    """
    leader_maps = [nodes.select("node", col("node").alias("leader"))]
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        leader_maps.append(_elect_leaders(edges, seed=len(leader_maps)))
        edges = _deduplicate_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "a", leader_maps[-1]), "b", leader_maps[-1]
            )
        )

    # Propagate labels from the smallest graph back to the largest, so each node is joined only once.
    labels = leader_maps.pop()
    while leader_maps:
        labels = _replace_with_leaders(leader_maps.pop(), "leader", labels)
    labels = materialise(labels, "labels")
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return labels.join(materialise(components, "components"), "leader").drop("leader")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialise(canonical_edges.distinct(), "edges")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_key(endpoint: str) -> Column:
        rank = lit(0) if seed <= _ORDERED_PASSES else xxhash64(endpoint, lit(seed))
        return struct(rank.alias("rank"), col(endpoint).alias("node"))

    min_endpoint = least(rank_key("a"), rank_key("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return materialise(
        candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader")),
        "leaders",
    )


def _replace_with_leaders(
    df: DataFrame, column: str, leader_map: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    leaders = leader_map.select(col("node").alias(column), col("leader").alias("_next"))
    joined = df.join(leaders, column, "left")
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")
