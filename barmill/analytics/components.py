"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, and no step collects a node's full adjacency list in
a single task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.hot_keys import aggregate_for_skew_join
from barmill.workspace import materialize


def local_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the minimum 0-based node ID in its component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_parents = aggregate_for_skew_join(
        edges, ["node"], F.min("parent").alias("least")
    ).toDF("parent", "least")
    return (
        edges.join(min_parents, "parent", "left")
        .select("node", F.coalesce("least", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_parents = aggregate_for_skew_join(
        edges, ["node"], F.min("parent").alias("least")
    )
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        edges.join(min_parents, "node")
        .select(child, "least")
        .toDF("node", "parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("role", "name")
    )
    degrees = endpoints.groupBy("name").agg(
        F.min("role").alias("role"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("role") == 0) & (F.col("links") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, given a two-column edge list.

    The minimum node of each component and isolated nodes are omitted from the result.
    """
    endpoint_cols = edges.columns
    parent_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    parent_edges = materialize(
        parent_edges.filter(F.col("node") != F.col("parent")).distinct(), "links"
    )
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)), "links")
    return parent_edges.withColumnRenamed("parent", "component")
