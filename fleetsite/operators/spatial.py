"""Spatial proximity search without a cross join.

Points are unit vectors (``x``, ``y``, ``z``) indexed by a grid of cubes, which needs no special
case at the poles or the antimeridian. The points are binned positions, so the lattice bounds the
number of points per cube, regardless of how many reports each point represents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    sequence,
    sin,
    struct,
)

from fleetsite.functions.geo import (
    EARTH_RADIUS_M,
    metres_to_chord,
    squared_chord_to_metres,
    unit_vector,
)

AXES = ("x", "y", "z")
CUBE = ("cube_x", "cube_y", "cube_z")

LatLon = tuple[float, float]


def containing_cube(side_m: float) -> dict[str, Column]:
    """Return the ``CUBE`` columns identifying the cube that contains a point."""
    side = side_m / EARTH_RADIUS_M
    return {name: floor(col(axis) / side) for name, axis in zip(CUBE, AXES)}


def explode_to_nearby_cubes(
    points: DataFrame, side_m: float, radius_m: float
) -> DataFrame:
    """Replicate each point to every cube within ``radius_m``: at most 8 if the radius is half a side."""
    side = side_m / EARTH_RADIUS_M
    radius_chord = metres_to_chord(radius_m)
    for name, axis in zip(CUBE, AXES):
        min_index, max_index = (
            floor((col(axis) + offset) / side)
            for offset in (-radius_chord, radius_chord)
        )
        points = points.withColumn(name, explode(sequence(min_index, max_index)))
    return points


def with_neighbours(points: DataFrame, radius_m: float) -> DataFrame:
    """Find the points within ``radius_m`` of each lattice ``point``, including the point itself.

    ``neighbours`` lists their ``point`` and ``report_count``; ``nearby_reports`` sums the counts.
    """
    side_m = 2 * radius_m
    candidates = points.withColumns(containing_cube(side_m)).select(
        *CUBE,
        *[
            col(name).alias(f"other_{name}")
            for name in ("point", "report_count", *AXES)
        ],
    )
    squared_chord = sum(F.pow(col(axis) - col(f"other_{axis}"), 2) for axis in AXES)
    neighbour = struct(
        *[col(f"other_{name}").alias(name) for name in ("point", "report_count")]
    )
    return (
        explode_to_nearby_cubes(points, side_m, radius_m)
        .join(candidates, list(CUBE))
        .where(squared_chord <= metres_to_chord(radius_m) ** 2)
        .groupBy("point", "report_count")
        .agg(
            collect_list(neighbour).alias("neighbours"),
            F.sum("other_report_count").alias("nearby_reports"),
        )
    )


def to_unit_vector(location: LatLon) -> tuple[float, float, float]:
    """Convert a latitude and longitude to a unit vector."""
    lat_rad, lon_rad = map(math.radians, location)
    return (
        math.cos(lat_rad) * math.cos(lon_rad),
        math.cos(lat_rad) * math.sin(lon_rad),
        math.sin(lat_rad),
    )


def place_at(locations: Sequence[LatLon], index: Column | str) -> tuple[Column, Column]:
    """Look up latitude and longitude by 0-based index in a short list of locations; null if out of range."""
    coordinates = (
        lit([location[axis] for location in locations]).cast("array<double>")
        for axis in (0, 1)
    )
    return tuple(get(values, index) for values in coordinates)


def squared_chords(locations: Sequence[LatLon]) -> Column:
    """Return an array of a point's squared chord distances to a small set of fixed locations.

    The locations are inlined as literals in generated code, which avoids a join and per-row trigonometry.
    """
    distance_exprs = [
        " + ".join(
            f"POWER({axis} - ({value!r}D), 2)"
            for axis, value in zip(AXES, to_unit_vector(location))
        )
        for location in locations
    ]
    return expr(f"CAST(ARRAY({', '.join(distance_exprs)}) AS ARRAY<DOUBLE>)")


def with_nearest(
    df: DataFrame, position_cols: Sequence[str], locations: Sequence[LatLon]
) -> DataFrame:
    """Add ``nearest``, the 1-based index of the closest of a few locations, and ``nearest_m`` to located rows.

    Distances are rounded to whole metres, and ties resolve to the location listed first.
    """
    # The squared chord distance at which the rounded distance would increase by one metre.
    tie_threshold = F.pow(2 * sin((col("nearest_m") + 0.5) / (2 * EARTH_RADIUS_M)), 2)
    ties_sql = ", ".join(
        f"IF(GET(_chords, {n}) <= _limit, {n + 1}, NULL)" for n in range(len(locations))
    )
    # Without null checks the generated method stays short enough for the JVM to compile.
    vector = {
        axis: coalesce(component, lit(math.nan))
        for axis, component in unit_vector(*position_cols).items()
    }
    return (
        df.withColumns(vector)
        .withColumn("_chords", squared_chords(locations))
        .withColumn(
            "nearest_m", floor(squared_chord_to_metres(array_min("_chords")) + 0.5)
        )
        .withColumn("_limit", greatest(tie_threshold, array_min("_chords")))
        .withColumn("nearest", expr(f"CAST(COALESCE({ties_sql or 'NULL'}) AS INT)"))
        .drop(*AXES, "_chords", "_limit")
    )
