"""Connected components of a similarity graph, both task-local and distributed."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from kneepoint.execution import materialize
from kneepoint.operators.skew import break_partitioning


class UnionFind:
    """Vectorized union-find, used within a task to reduce its edges to at most one per node."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets of each pair of nodes. The root of a set is its smallest node."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Given ``(node, root)`` edges, map each node to the smallest node in its component.

    The smallest node itself has no row. Large-star and small-star steps alternate (Kiveris et al.,
    2014), so a chain of n nodes takes about log n iterations. Each step is an aggregation and a
    join that adaptive query execution can split; adjacency lists are never collected.
    """
    edges = input_edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each node's ``smallest_id`` with ``component_id``, its minimum over the component.

    The ``root`` column distinguishes components even if all ids are null.
    """
    nodes_with_root = nodes.join(find_component_roots(edges), "node", "left")
    nodes_with_root = nodes_with_root.withColumn("root", coalesce("root", "node"))
    min_ids = nodes_with_root.groupBy("root").agg(
        F.min("smallest_id").alias("component_id")
    )
    return materialize(
        nodes_with_root.drop("smallest_id").join(break_partitioning(min_ids), "root")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return break_partitioning(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    minima = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(minima, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether all components are stars: a node with an outgoing edge has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_flags = endpoints.groupBy("node").agg(
        expr("any(points) AND count(*) > 1 AS is_tangled")
    )
    return node_flags.filter("is_tangled").isEmpty()
