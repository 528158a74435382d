"""Connected components by partition-aware star contraction (Kim, Han and Park, 2022).

Nodes are hash-partitioned. In each iteration, a partition computes the components of its nodes' edges and rewrites
each as a two-level star: every node points to the minimum node of its own partition, and only those local minima point
to the component's minimum. This avoids skew, since even a component that spans the whole graph stays distributed over
all partitions. The algorithm converges when no partition changes an edge, and every node then has its component's id.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, explode

from riskfold.runtime import checkpoint

EDGES_PER_PARTITION = 500_000

_CONTRACTED_EDGE_SCHEMA = (
    "node bigint, parent bigint, component bigint, at_home boolean, changed boolean"
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node id it can reach (``component``), given edges as two bigint columns.

    Only nodes with an edge to another node are returned. Each iteration is one shuffle and is checkpointed; the number
    of iterations is logarithmic in the longest chain. The initial edges of any single node must fit in one task.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    links = checkpoint(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS parent"
        ).distinct()
    )
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(links.count() / EDGES_PER_PARTITION),
    )
    partition_exprs = [
        f"pmod(xxhash64({endpoint}), {n_partitions}) AS {endpoint}_home"
        for endpoint in ("node", "parent")
    ]
    while True:
        partitioned = links.selectExpr("node", "parent", *partition_exprs).withColumn(
            "part", explode(array_distinct(array("node_home", "parent_home")))
        )
        links = checkpoint(
            partitioned.groupBy("part").applyInArrow(
                _contract_edges, _CONTRACTED_EDGE_SCHEMA
            )
        )
        if links.filter("changed").isEmpty():
            members = links.filter("at_home").select("node", "component")
            return members.union(
                members.selectExpr("component AS node", "component").distinct()
            )


def merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Link ``left`` with ``right`` by vectorised union-find and return the minimum index connected to each element."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _contract_edges(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["node"], edges["parent"]])
    nodes, first_indices, node_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    partition_ids = np.concatenate([edges["node_home"], edges["parent_home"]])[
        first_indices
    ]
    larger, smaller = np.split(node_indices, 2)
    indices = np.arange(len(nodes))
    roots = merged(indices, larger, smaller)
    _, local_roots, group_ids = np.unique(
        partition_ids * len(nodes) + roots, return_index=True, return_inverse=True
    )
    parents = np.where(local_roots[group_ids] == indices, roots, local_roots[group_ids])
    contracted = {
        "node": nodes,
        "parent": nodes[parents],
        "component": nodes[roots],
        "at_home": partition_ids == edges["part"][0].as_py(),
        "changed": np.full(len(nodes), (parents[larger] != smaller).any()),
    }
    return pa.table(contracted).filter(parents != indices)
