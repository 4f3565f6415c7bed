"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and a path of length n needs about log n iterations. Neighbourhoods are aggregated with
`min` and joined back, never collected, so high-degree nodes do not become a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.files import materialize
from smeltery.operators.joins import lookup_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Roots themselves, including isolated nodes, are omitted from the result.
    """
    non_loop_edges = edge_list.toDF("one", "two").filter("one != two")
    edges = materialize(
        non_loop_edges.selectExpr(
            "greatest(one, two) AS high", "least(one, two) AS low"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges), {"low": "high"})
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    nodes = adjacency.groupBy("node").agg(
        F.min("other").alias("smallest"), F.count("*").alias("degree")
    )
    return nodes.filter("smallest < node AND degree > 1").isEmpty()
