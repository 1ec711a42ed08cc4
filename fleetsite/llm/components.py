"""Connected components of a graph whose edges link rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from fleetsite.llm.frames import broadcast_if_small, stored
from fleetsite.workspace import Staged


def connected_components(input_edges: DataFrame) -> Staged:
    """Map each ``node`` in an edge list (``node``, ``other``) to the smallest node reachable from it.

    That root node, the ``component``, has no output row. Each iteration links every node to its
    smallest neighbour, shortcuts the resulting paths, and rewires the other edges to the nodes' parents
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). No step
    collects a whole component or adjacency list.
    """
    node = col("node")
    other = col("other")
    parent = col("parent")
    oriented_cols = greatest(node, other).alias("node"), least(node, other).alias(
        "other"
    )
    edges = stored(input_edges.where(node != other).select(*oriented_cols)).frame
    while True:
        parents = stored(edges.groupBy("node").agg(F.min(other).alias("parent")))
        parent_lookup = broadcast_if_small(parents)
        other_parent = coalesce("above", other)
        rewired_edges = (
            edges.join(parent_lookup, "node")
            .join(parent_lookup.toDF("other", "above"), "other", "left")
            .select(
                when(other == parent, node).otherwise(parent).alias("node"),
                other_parent.alias("other"),
                ((other != parent) | (other != other_parent)).alias("moved"),
            )
        )
        result = stored(
            rewired_edges.select(*oriented_cols, "moved"), moved=count_if("moved")
        )
        if not result.metrics["moved"]:
            return parents.select("node", parent.alias("component"))
        edges = result.frame.where(node != other).drop("moved")


def with_component(df: DataFrame, labels: Staged) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    labelled_df = df.join(broadcast_if_small(labels), "node", "left")
    return labelled_df.withColumn("component", coalesce("component", "node"))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run task-local union-find on index pairs, updating ``roots`` in place to each set's smallest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
