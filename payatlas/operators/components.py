"""Distributed connected components for graphs of any size and topology.

Implements the alternating large-star/small-star algorithm of Kiveris, Lattanzi, Mirrokni, Rastogi
and Vassilvitskii, "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a path of n nodes takes about log n iterations rather than n. The edges of high-degree
nodes are partially aggregated before the shuffle. Both sides of each join are checkpointed as
tables, because only then can adaptive query execution (AQE) split skewed partitions across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from payatlas.workspace import checkpoint_as_table, checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to the smallest node of its ``component``.

    Node IDs are integers. The smallest node of each component is omitted from the result.
    """
    directed_edges = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    while True:
        directed_edges, edge_metrics = checkpoint_with_metrics(
            directed_edges.distinct(), checkpoint_as_table, n=count("*")
        )
        min_neighbours, node_metrics = checkpoint_with_metrics(
            _find_smallest_neighbours(directed_edges), checkpoint_as_table, n=count("*")
        )
        directed_edges, update_metrics = checkpoint_with_metrics(
            large_star(directed_edges, min_neighbours),
            checkpoint_as_table,
            n=count_if("moved"),
        )
        # Converged: each node has one edge and none was updated, so every component is a star.
        if edge_metrics["n"] == node_metrics["n"] and not update_metrics["n"]:
            return directed_edges.selectExpr("node", "other AS component")
        directed_edges = small_star(
            directed_edges,
            checkpoint_as_table(_find_smallest_neighbours(directed_edges)),
        )


def large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(
        min_neighbours.withColumnRenamed("node", "other"), "other", "left"
    )
    return joined.selectExpr(
        "node", "coalesce(smallest, other) AS other", "smallest IS NOT NULL AS moved"
    )


def small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(min_neighbours, "node")
    return joined.selectExpr(
        "IF(other = smallest, node, other) AS node", "smallest AS other"
    )


def _find_smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("smallest"))
