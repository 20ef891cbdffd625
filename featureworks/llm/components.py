"""Connected components of linked documents, via alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Before and after each pair of steps, every task also contracts its local edges into stars. Near-duplicate graphs are
almost star-shaped already, so they converge in an iteration or two. No step increases the edge count, a chain takes a
logarithmic number of iterations, and each iteration is materialized to shared storage.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.frames import salted_lookup_join, stored
from featureworks.operators.joins import find_hot_keys, lookup_join


def find_connected_components(
    edge_list: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest id in its connected component.

    Nodes that are their own root are omitted.
    """
    edges = _contract_edges(edge_list, edges_per_task)
    while not _is_star_forest(edges):
        large_star = salted_lookup_join(
            edges, _min_root_per_node(edges).toDF("root", "lowest"), "root", "left"
        )
        large_star = large_star.select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        min_roots = _min_root_per_node(large_star)
        root_edges = lookup_join(
            large_star, min_roots, ["node"], "inner", find_hot_keys(edges, ["node"])
        ).select("root", "lowest")
        edges = _contract_edges(root_edges.union(min_roots), edges_per_task)
    return edges


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node over a task's local edges. Nodes are numbered from 0."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def with_roots(df: DataFrame, roots: DataFrame, node_col: str) -> DataFrame:
    """Add the ``root`` of each id in ``node_col``, using the output of ``find_connected_components``."""
    return df.join(roots.toDF(node_col, "root"), node_col, "left").withColumn(
        "root", F.coalesce("root", node_col)
    )


def _contract_edges(edge_list: DataFrame, edges_per_task: int) -> DataFrame:
    """Direct each edge to its smaller endpoint, then replace each partition's edges with equivalent stars."""
    endpoint_exprs = ("greatest(node, root) AS node", "least(node, root) AS root")
    edges = stored(
        edge_list.toDF("node", "root")
        .filter("node != root")
        .selectExpr(*endpoint_exprs)
        .distinct()
    )
    n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    return stored(
        edges.repartition(n_tasks).mapInArrow(
            _build_star_edges, "node bigint, root bigint"
        )
    )


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        nodes, endpoints = np.unique(
            np.array(pa.Table.from_batches(partition_batches).columns),
            return_inverse=True,
        )
        roots = nodes[find_local_roots(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("any(points) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
