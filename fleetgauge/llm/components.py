"""Distributed connected components using alternating large-star and small-star steps.

Each step reconnects edges to nodes with smaller IDs without increasing the edge count. Within a few
iterations, every component converges to a star centred on its minimum node (Kiveris et al., 2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.joins import lookup_join
from fleetgauge.sources.scratch import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``component_id``, the minimum ID in its component.

    ``edge_list`` has two node ID columns, in either order. The result is itself a valid edge list.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = checkpoint(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("doc_id", "component_id")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    new_edges = _with_min_neighbour(edges, "low").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )
    return checkpoint(new_edges)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_edges = _with_min_neighbour(edges, "high").selectExpr(
        "if(low = smallest, high, low)", "smallest"
    )
    return checkpoint(new_edges.toDF("high", "low").distinct())


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(join_key, "smallest")
    return lookup_join(edges, checkpoint(min_neighbours), [join_key], "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, hangs)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(hangs) and count(*) > 1 as is_unsettled")
    )
    return not nodes.filter("is_unsettled").count()
