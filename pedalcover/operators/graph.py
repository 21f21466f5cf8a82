"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pedalcover.functions.naming import aliased_exprs
from pedalcover.operators.joins import lookup_join
from pedalcover.operators.staging import measure, stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `node` with its `component`, the smallest node reachable from it.

    Edges are undirected and have the columns node and neighbour, of any orderable type. Nodes
    with only self-loops are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). These shorten paths geometrically and never increase the edge
    count. A node's neighbours are only aggregated, never collected into a list.
    """
    current_edges = stage_table(_canonicalize_edges(edges))
    while True:
        symmetric_edges = current_edges.union(current_edges.select("neighbour", "node"))
        neighbour_bounds, stats = measure(
            symmetric_edges.groupBy("node").agg(
                *aliased_exprs(low="min(neighbour)", high="max(neighbour)")
            ),
            unsettled="count_if(low < node AND low != high)",
        )
        if not stats["unsettled"]:
            return neighbour_bounds.selectExpr("node", "least(node, low) AS component")
        current_edges = stage_table(
            _small_star(_large_star(current_edges, neighbour_bounds))
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller endpoint, and deduplicate."""
    return (
        edges.filter("node != neighbour")
        .selectExpr(
            "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
        )
        .distinct()
    )


def _large_star(edges: DataFrame, neighbour_bounds: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    joined = lookup_join(edges, neighbour_bounds, {"neighbour": "node"}, ["low"])
    return joined.selectExpr("node", "least(neighbour, low) AS neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(*aliased_exprs(low="min(neighbour)"))
    joined = lookup_join(edges, min_neighbours, ["node"], ["low"])
    star_edges = joined.selectExpr("explode(array(node, neighbour)) AS member", "low")
    return _canonicalize_edges(star_edges.toDF("node", "neighbour"))
