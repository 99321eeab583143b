"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchloom.functions.columns import aliased
from matchloom.operators.skew import lookup
from matchloom.session import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label every non-isolated `node` with its `component`, identified by the smallest reachable node.

    `input_edges` has `node` and `neighbour` columns of any orderable type, with edges in either or both directions.
    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star. Hubs and cliques
    converge in one or two iterations and chains in a logarithmic number. No step collects a node's adjacency list.
    """
    oriented_edges = input_edges.selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
    )
    edges = stage(oriented_edges.filter("node != neighbour").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)).distinct())
    return edges.selectExpr(
        "explode(array(node, neighbour)) AS node", "neighbour AS component"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(*aliased(lowest="min(neighbour)"))
        .toDF("neighbour", "lowest")
    )
    return lookup(edges, min_neighbours, "neighbour").selectExpr(
        "node", "coalesce(lowest, neighbour) AS neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(*aliased(lowest="min(neighbour)"))
    return lookup(edges, min_neighbours, "node", "inner").selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, is_leaf)"
    )
    return (
        endpoints.groupBy("node")
        .agg(*aliased(open="count(*) > 1 AND any(is_leaf)"))
        .filter("open")
        .count()
        == 0
    )
