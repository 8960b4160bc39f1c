"""Connected components of a graph given as an edge table.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): alternating large-star
and small-star steps flatten every component into a star rooted at its smallest node. The number of iterations
is logarithmic in the path length, and the edge table never grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens.operators.joins import null_safe_join
from duetlens.sources.scratch import materialize


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Return ``(node, component)`` for every node except the smallest in each component.

    ``edges`` has two non-null columns of the same type, and ``component`` is the component's smallest node. Each
    iteration is materialized in the shared scratch folder, so executor loss costs at most one iteration. Even small
    graphs are partitioned across all cores; larger ones get more partitions according to ``edges_per_task``.
    """
    oriented = _orient_edges(edges)
    n_tasks = max(
        2,
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(oriented.count() / edges_per_task),
    )
    return components_by_joins(_collapse_within_tasks(oriented.repartition(n_tasks)))


def components_by_joins(edges: DataFrame) -> DataFrame:
    """Compute :func:`connected_components` without Python on the executors, at the cost of a few more iterations."""
    oriented = _orient_edges(edges)
    while not _is_star_forest(oriented):
        oriented = materialize(_small_star(_large_star(oriented)))
    return oriented.withColumnRenamed("parent", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    return materialize(
        edges.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
        ).where("node != parent")
    )


def _collapse_within_tasks(edges: DataFrame) -> DataFrame:
    """Collapse each partition's edges into stars with a local union-find to reduce the number of iterations."""

    def collapse_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        local_edges = pd.concat(frames)
        codes, node_ids = pd.factorize(
            pd.concat([local_edges["node"], local_edges["parent"]]), sort=True
        )
        src, dst = np.split(codes, 2)
        root = np.arange(len(node_ids))
        while (root[src] != root[dst]).any():
            endpoint_roots = root[src], root[dst]
            np.minimum.at(
                root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (root[root] != root).any():
                root = root[root]
        is_leaf = root != np.arange(len(node_ids))
        yield pd.DataFrame(
            {"node": node_ids[is_leaf], "parent": node_ids[root[is_leaf]]}
        )

    return edges.mapInPandas(collapse_partition, edges.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("smallest"))
        .withColumnRenamed("node", "parent")
    )
    joined = null_safe_join(edges, min_parents, ["parent"], "left")
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        null_safe_join(edges, min_parents, ["node"])
        .select(child.alias("node"), F.col("smallest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents or is both a child and a parent."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "name")
    )
    node_stats = endpoints.groupBy("name").agg(
        F.min("side").alias("first_side"), F.count("*").alias("links")
    )
    return node_stats.where((F.col("first_side") == 0) & (F.col("links") > 1)).isEmpty()
