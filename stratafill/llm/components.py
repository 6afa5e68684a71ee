"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafill.operators.joins import lookup_join
from stratafill.session import materialize


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to one edge from each non-root node to the smallest node in its component."""
    nodes, edges = np.unique(np.stack((src, dst)), return_inverse=True)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` must also have ``node`` and ``root`` columns, with ``root`` the smaller endpoint. Converges in
    O(log^2 n) iterations for n nodes, each of which is checkpointed. No step collects a node's neighbours: minimums
    are pre-aggregated and joined back, which spreads high-degree nodes across many tasks.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root points to another root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, points_up)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(points_up) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _with_min_root(edges: DataFrame, join_key: str) -> DataFrame:
    min_roots = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )
    return lookup_join(edges, min_roots, join_key)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        _with_min_root(edges, "root")
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_edges = _with_min_root(edges, "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
    return new_edges.distinct()
