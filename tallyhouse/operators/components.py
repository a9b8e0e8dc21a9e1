"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and the number of iterations is logarithmic in the path length. Each step is a per-node
minimum and a join, so a high-degree node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup, shuffled
from tallyhouse.session import materialise


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column undirected edge list with its component's ``root``.

    The root is the lowest id in the component. Root nodes themselves are omitted.
    """
    endpoints = edge_list.toDF("a", "b").filter("a <> b")
    edges = endpoints.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    edges = materialise(edges.distinct())
    while True:
        edges = materialise(_small_star(_large_star(edges)).distinct())
        if _is_star_forest(edges):
            return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Return the minimum of each node's lower neighbours.

    Never broadcast the result: it has a row per node, and small edge files can hold millions.
    """
    return shuffled(
        edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _min_neighbours(edges, "low"), "low")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its lower neighbours to the lowest of them."""
    joined = lookup(edges, _min_neighbours(edges, "high"), "high")
    return joined.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    not_converged = F.expr("bool_or(is_high) AND count(*) > 1")
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
