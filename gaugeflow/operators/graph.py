"""Connected components of a graph.

Edges are rewired until each component is a star rooted at its smallest node. The number of
iterations is logarithmic in the component size (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014).
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.joins import join_on
from gaugeflow.sources.folders import ScratchSpace

# Maximum edges per task in the local pass that precedes the distributed iterations.
EDGES_PER_TASK = 500_000


def connected_components(
    nodes: DataFrame,
    key: str,
    edge_list: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add `group_id`, the smallest key reachable from a node. `edge_list` has two key columns."""
    scratch = ScratchSpace(nodes.sparkSession)
    edges = scratch.replace(edge_list.toDF("child", "parent").where("child <> parent"))
    num_partitions = max(1, ceil(edges.count() / edges_per_task))
    edges = scratch.replace(
        edges.repartition(num_partitions).mapInPandas(_collapse_to_stars, edges.schema)
    )
    while not _is_star_forest(edges):
        edges = scratch.replace(_propagate_min_parent(_compress_paths(edges)))
    with_roots = join_on(nodes, edges.toDF(key, "group_id"), [key], "left")
    return with_roots.withColumn("group_id", F.coalesce("group_id", key))


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Compute, in memory, the smallest node reachable from each node 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        edge_roots = np.stack([roots[src], roots[dst]])
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _collapse_to_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Collapse a partition's edges into stars to reduce the number of shuffle iterations."""
    if edge_batches := list(batches):
        endpoints = pd.concat(
            [batch[column] for column in ("child", "parent") for batch in edge_batches]
        )
        keys, node_indices = np.unique(endpoints, return_inverse=True)
        roots = local_connected_components(len(keys), *np.split(node_indices, 2))
        is_child = roots != np.arange(len(keys))
        yield pd.DataFrame({"child": keys[is_child], "parent": keys[roots[is_child]]})


def _min_parents(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("child").alias(key_alias)).agg(
        F.expr("min(parent) AS least")
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    joined = join_on(edges, _min_parents(edges, "parent"), ["parent"], "left")
    return joined.selectExpr("child", "coalesce(least, parent) AS parent")


def _propagate_min_parent(edges: DataFrame) -> DataFrame:
    """Connect each child and its other parents to that child's minimum parent."""
    joined = join_on(edges, _min_parents(edges, "child"), ["child"])
    rewired = joined.selectExpr(
        "if(parent = least, child, parent) AS child", "least AS parent"
    )
    return rewired.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS tangled")
    )
    return node_flags.where("tangled").isEmpty()
