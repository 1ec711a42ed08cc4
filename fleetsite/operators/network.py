"""Graph algorithms on the fleet's movement network, with areas as nodes and ``area_flows`` rows as edges."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetsite.functions.geo import (
    AREA_COLUMNS,
    AREA_PLACES,
    distance_m,
    geo_bin,
    lattice_id,
    lattice_tile_id,
    lattice_position_columns,
)
from fleetsite.operators.spatial import LatLon, place_at
from fleetsite.workspace import materialize, spool, stage

_ITERATIONS_PER_PLAN = 7
_UNREACHED = 2**62


def _build_edges(flows: DataFrame) -> DataFrame:
    return flows.select(
        lattice_id("from_lat", "from_lon", AREA_PLACES).alias("source"),
        lattice_id("to_lat", "to_lon", AREA_PLACES).alias("target"),
        "leg_count",
        floor(distance_m("from_lat", "from_lon", "to_lat", "to_lon") + 0.5).alias(
            "length_m"
        ),
    )


def area_flow_rank(
    flows: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    areas_per_pool: int = 50_000,
) -> DataFrame:
    """Compute each area's centrality in the movement network using weighted PageRank.

    Redistributing the rank of dangling nodes to all areas would require a global sum per iteration.
    Instead, virtual *pool* nodes receive a copy of the rank sent to dangling nodes and redistribute it.
    Each iteration is then the same join and aggregation, so several can run in one query plan.
    """
    edges = materialize(_build_edges(flows).drop("length_m"))
    leg_count = col("leg_count")
    zero = lit(0).cast("long")
    endpoints = array(
        struct(
            col("target").alias("node"),
            leg_count.alias("legs_in"),
            zero.alias("legs_out"),
        ),
        struct(
            col("source").alias("node"),
            zero.alias("legs_in"),
            leg_count.alias("legs_out"),
        ),
    )
    areas = stage(
        edges.select(inline(endpoints))
        .groupBy("node")
        .agg(F.sum("legs_in").alias("legs_in"), F.sum("legs_out").alias("legs_out")),
        dead_ends=count_if(col("legs_out") == 0),
    )
    uniform_share = 1 / max(areas.rows, 1)
    dangling_share = areas.metrics["dead_ends"] * uniform_share

    # Pool nodes have negative IDs. All hold the same rank, and each feeds a bounded set of areas.
    pool_count = areas.rows // areas_per_pool + 1
    pools = flows.sparkSession.range(-pool_count, 0, numPartitions=1).toDF("node")
    # A leg is at most 11 km long, which bounds each area's out-degree and so the window partition size.
    weighted_edges = edges.select(
        "source",
        "target",
        (leg_count / F.sum(leg_count).over(Window.partitionBy("source"))).alias(
            "share"
        ),
    )
    dangling_nodes = areas.frame.where("legs_out = 0").select(
        col("node").alias("target")
    )
    all_pool_ids = explode(sequence(lit(-pool_count), lit(-1)))
    assigned_pool_id = -1 - pmod(xxhash64("node"), lit(pool_count))
    transitions = spool(
        weighted_edges.union(
            weighted_edges.join(dangling_nodes, "target").select(
                "source", all_pool_ids, "share"
            )
        )
        .union(areas.frame.select(assigned_pool_id, "node", lit(uniform_share)))
        .union(pools.select("node", "node", lit(dangling_share)))
    )

    initial_rank = when(col("node") < 0, dangling_share).otherwise(uniform_share)
    incoming_rank = F.sum(col("flow_rank") * col("share"))
    next_rank = (initial_rank * (1 - damping) + col("received") * damping).alias(
        "flow_rank"
    )
    ranks = (
        areas.frame.select("node").union(pools).withColumn("flow_rank", initial_rank)
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            ranks = materialize(ranks)
        ranks = (
            ranks.withColumnRenamed("node", "source")
            .join(transitions, "source")
            .groupBy(col("target").alias("node"))
            .agg(incoming_rank.alias("received"))
            .select("node", next_rank)
        )
    return areas.frame.join(ranks, "node").select(
        *lattice_position_columns("node", AREA_COLUMNS, AREA_PLACES),
        "legs_in",
        "legs_out",
        "flow_rank",
    )


def network_distance_to_sites(
    flows: DataFrame, sites: Sequence[LatLon], tile_side: int = 100
) -> DataFrame:
    """Compute each area's shortest-path distance to the nearest of ``sites``, which are ordered best first.

    Each iteration solves shortest paths within each map tile, starting from the current distances.
    The iteration count therefore depends on the tile boundaries a path crosses, not its edge count.
    """
    # Each label encodes distance and site rank in one integer, so taking the minimum also breaks ties.
    radix = len(sites) + 1
    source_tile, target_tile = (
        lattice_tile_id(endpoint, tile_side, AREA_PLACES)
        for endpoint in ("source", "target")
    )
    edges = materialize(
        _build_edges(flows).select(
            "source", "target", (col("length_m") * radix).alias("cost")
        )
    )
    labels = _initial_labels(
        edges.withColumn("crosses_border", source_tile != target_tile), sites
    )
    while True:
        target_labels = labels.select(col("node").alias("target"), "label", "is_gate")
        self_loops = target_labels.withColumns(
            {"source": col("target"), "cost": lit(0)}
        )
        relaxed = stage(
            edges.join(target_labels, "target")
            .unionByName(self_loops)
            .withColumn("tile", source_tile)
            .groupBy("tile")
            .applyInArrow(
                _relax_tile,
                "node BIGINT, label BIGINT, is_gate BOOLEAN, improved BOOLEAN",
            ),
            news=count_if(col("is_gate") & col("improved")),
        )
        labels = relaxed.frame
        if not relaxed.metrics["news"]:
            break
    label = when(col("label") < _UNREACHED, col("label"))
    return labels.select(
        *lattice_position_columns("node", AREA_COLUMNS, AREA_PLACES),
        floor(label / radix).alias("distance_m"),
        (label % radix).cast("int").alias("site_rank"),
    )


def _initial_labels(links: DataFrame, sites: Sequence[LatLon]) -> DataFrame:
    """Label site nodes by rank and all others as unreached. ``is_gate`` marks targets of cross-tile edges."""
    index = col("id").cast("int")
    unreached = lit(_UNREACHED)
    site_area = lattice_id(
        *[geo_bin(coord, AREA_PLACES) for coord in place_at(sites, index)], AREA_PLACES
    )
    return (
        links.sparkSession.range(len(sites), numPartitions=1)
        .select(
            site_area.alias("node"),
            (index + 1).alias("label"),
            lit(False).alias("is_gate"),
        )
        .union(links.select("source", unreached, lit(False)))
        .union(links.select("target", unreached, "crosses_border"))
        .groupBy("node")
        .agg(F.min("label").alias("label"), bool_or("is_gate").alias("is_gate"))
    )


def _relax_tile(links: pa.Table) -> pa.Table:
    """Run Bellman-Ford on the outgoing edges of a tile's nodes. Each edge carries its target's label.

    ``links`` must include a self-loop for every node in the tile.
    """
    source, target, cost, previous_labels = (
        links[name].to_numpy() for name in ("source", "target", "cost", "label")
    )
    nodes, first_index, target_index = np.unique(
        target, return_index=True, return_inverse=True
    )
    source_index = np.searchsorted(nodes, source)
    labels = previous_labels[first_index]
    while (can_relax := labels[target_index] + cost < labels[source_index]).any():
        np.minimum.at(
            labels, source_index[can_relax], (labels[target_index] + cost)[can_relax]
        )
    result = {
        "node": target,
        "label": labels[target_index],
        "is_gate": links["is_gate"],
        "improved": labels[target_index] < previous_labels,
    }
    return pa.table(result).filter(source == target)
