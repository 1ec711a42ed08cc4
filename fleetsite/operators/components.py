"""Connected components of a spatially partitioned graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    posexplode,
    size,
    sort_array,
    when,
)

from fleetsite.workspace import spool, stage


def connected_components(edges: DataFrame, tile: Column) -> DataFrame:
    """Label each endpoint of the edges (``point``, ``other``) with its ``component``.

    The label is the component's minimum point id. ``tile`` partitions the edges into map tiles of
    bounded size. Each tile is solved by one task, which leaves one node per local component. Local
    components that share a point are then merged by star contraction, in a number of iterations that
    grows only polylogarithmically with the length of a chain.
    """
    local_components = stage(
        edges.select("point", "other", tile.alias("tile"))
        .groupBy("tile")
        .applyInArrow(_label_tile_components, "point BIGINT, piece BIGINT")
        .groupBy("point")
        .agg(sort_array(collect_set("piece")).alias("pieces")),
        shared=count_if(size("pieces") > 1),
    )
    labels = local_components.frame.withColumn("component", get("pieces", 0))
    if not local_components.metrics["shared"]:
        return labels.drop("pieces")
    cross_tile_edges = labels.select(
        explode("pieces").alias("high"), col("component").alias("low")
    )
    roots = contract_to_stars(cross_tile_edges.where("high > low").distinct())
    return labels.join(roots, col("component") == col("high"), "left").select(
        "point", coalesce("low", "component").alias("component")
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire edges (``high``, ``low``) until each points to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014).
    """
    edges = spool(edges)
    while not _is_star_forest(edges):
        min_neighbours = edges.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("lowest")
        )
        large_star = edges.join(
            min_neighbours, col("low") == col("node"), "left"
        ).select("high", coalesce("lowest", "low").alias("low"))
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("lowest"))
        leaf = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
        small_star = large_star.join(min_neighbours, "high").select(
            leaf.alias("high"), col("lowest").alias("low")
        )
        edges = spool(small_star.distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.where("side = 0 AND degree > 1").isEmpty()


def _label_tile_components(edges: pa.Table) -> pa.Table:
    endpoints = np.stack([edges["point"].to_numpy(), edges["other"].to_numpy()])
    points, indices = np.unique(endpoints, return_inverse=True)
    indices = indices.reshape(endpoints.shape)
    parent = np.arange(len(points))
    while ((roots := parent[indices])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pa.table({"point": points, "piece": points[parent]})
