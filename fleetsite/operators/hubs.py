"""Spatial clustering to detect hubs that span many cells, such as depots and stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    negative,
    struct,
    when,
)

from fleetsite.functions.geo import (
    CELL_COLUMNS,
    CELL_PLACES,
    geo_bin,
    lattice_id,
    lattice_position,
    lattice_tile_id,
    lattice_width,
    lattice_position_columns,
    unit_vector,
)
from fleetsite.functions.speed import is_standing
from fleetsite.operators.components import connected_components
from fleetsite.operators.joins import join_lookup
from fleetsite.operators.reports import located
from fleetsite.operators.spatial import with_neighbours
from fleetsite.workspace import Staged, materialize, stage

POINT_PLACES = 4
TILE_SIDE = 512


def occupied_points(reports: DataFrame, places: int = CELL_PLACES) -> Staged:
    """Stage the ``report_count`` and unit vector of each lattice ``point`` with located reports.

    The ``reports`` metric holds the total report count.
    """
    point = lattice_id(
        geo_bin("latitude", places), geo_bin("longitude", places), places
    )
    counts = (
        located(reports)
        .groupBy(point.alias("point"))
        .agg(count("*").alias("report_count"))
    )
    vectors = unit_vector(*lattice_position("point", places))
    return stage(counts.withColumns(vectors), reports=F.sum("report_count"))


def merge_adjacent_hubs(
    reports: DataFrame, places: int = CELL_PLACES, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Merge adjacent cells with at least average traffic into hubs, each identified by its busiest cell."""
    cells = occupied_points(reports, places)
    min_reports = -(-(cells.metrics["reports"] or 0) // max(cells.rows, 1))
    dense_cells = cells.frame.where(col("report_count") >= min_reports).select(
        "point", "report_count"
    )

    # Emit a self-loop and edges to the four forward neighbours; the other four emit their edge to this cell.
    width = lattice_width(places)
    offset = explode(lit([0, 1, width - 1, width, width + 1]))
    edges = (
        dense_cells.select("point", offset.alias("offset"))
        .withColumn("other", col("point") + col("offset"))
        .join(dense_cells.select(col("point").alias("other")), "other", "left_semi")
    )
    components = connected_components(
        edges, lattice_tile_id("point", tile_side, places)
    )
    members = dense_cells.join(components, "point")
    hubs = stage(
        members.groupBy("component").agg(
            min_by("point", struct(negative("report_count"), "point")).alias("hub"),
            count("*").alias("hub_cells"),
            F.sum("report_count").alias("hub_reports"),
        )
    )
    return join_lookup(members, hubs, ["component"]).select(
        *lattice_position_columns("point", CELL_COLUMNS, places),
        "report_count",
        *lattice_position_columns("hub", ("hub_lat", "hub_lon"), places),
        "hub_cells",
        "hub_reports",
    )


def cluster_standing_positions(
    reports: DataFrame,
    radius_m: float = 25,
    min_reports: int = 20,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Cluster stationary vehicle positions with DBSCAN, weighted by report count.

    Each cluster is labelled with its minimum core point ID, and border points take the minimum label
    among neighbouring core points, so the result does not depend on traversal order.
    """
    standing = occupied_points(reports.where(is_standing()), POINT_PLACES)
    points = materialize(with_neighbours(standing.frame, radius_m))
    is_core = col("nearby_reports") >= min_reports
    core_points = points.where(is_core)
    neighbour_edges = core_points.select(
        "point", explode("neighbours.point").alias("other")
    )
    core_edges = neighbour_edges.where("point <= other").join(
        core_points.select(col("point").alias("other")), "other", "left_semi"
    )
    clusters = connected_components(
        core_edges, lattice_tile_id("point", tile_side, POINT_PLACES)
    )
    labels = (
        neighbour_edges.join(clusters, "point")
        .groupBy(col("other").alias("point"))
        .agg(F.min("component").alias("label"))
    )
    role = when(is_core, "core").when(isnotnull("label"), "border").otherwise("noise")
    return points.join(labels, "point", "left").select(
        *lattice_position_columns("point", ("point_lat", "point_lon"), POINT_PLACES),
        "report_count",
        role.alias("role"),
        *lattice_position_columns("label", ("label_lat", "label_lon"), POINT_PLACES),
    )
