"""Infer each route's geometry from noisy, sparse position reports."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    ceil,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    hypot,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    percentile,
    percentile_approx,
    radians,
    row_number,
    sequence,
    sin,
    struct,
    when,
    zeroifnull,
)

from fleetsite.functions.geo import (
    AREA_PLACES,
    EARTH_RADIUS_M,
    POSITION_COLUMNS,
    distance_m,
    geo_bin,
    lattice_id,
    unit_vector,
)
from fleetsite.functions.speed import KMH_PER_MPS
from fleetsite.operators.joins import join_lookup
from fleetsite.operators.movement import MAX_GAP_S, MAX_SPEED_KMH
from fleetsite.operators.reports import located, filter_tracked
from fleetsite.operators.spatial import CUBE, containing_cube, explode_to_nearby_cubes
from fleetsite.workspace import materialize, spool, stage

MAX_DETOUR_M = 1000
CORRIDOR_M = 200

# A run is one vehicle's trip, or its day on a route without trip ids. The date caps it at 86,400 fixes.
_RUN = ("route_id", "vehicle_id", "trip_id", "start_date", "report_date")
_PATTERN = ("route_id", "low_end", "high_end")
_VERTEX = ("route_id", "branch_no", "point_no")
# Cap on the time gap used to check whether a vehicle could have driven between two fixes.
_MAX_RUN_GAP_S = 6 * MAX_GAP_S


def infer_route_corridors(
    reports: DataFrame, spacing_m: float = 100, min_branch_share: float = 0.1
) -> DataFrame:
    """Return each route as vertices about ``spacing_m`` apart. A branch's first and last vertices are its termini.

    Runs between the same two areas form a *pattern*, whose draft polyline is their median position at equal
    fractions of their length. Branch 1 is the pattern with the highest weight (run count times median length).
    Another pattern becomes a branch if it has at least ``min_branch_share`` of that weight and partly overlaps
    the higher-ranked patterns while also diverging from them.

    Every located report on the route is then matched to its nearest vertex, and each vertex is shifted by the
    median lateral offset of its reports, so partial runs and reports without a trip, vehicle or time also count.
    ``report_count`` is the number of matched reports and ``spread_m`` is the interquartile range of their offsets.
    """
    legs = spool(_build_run_legs(reports))
    patterns = stage(_rank_candidate_patterns(legs, spacing_m, min_branch_share))
    drafts = materialize(
        _build_draft_polylines(
            join_lookup(legs, patterns, _PATTERN).where(isnotnull("points"))
        )
    )
    polylines = materialize(_with_normals(_select_branches(drafts)))

    branch_window = Window.partitionBy("route_id", "branch_no").orderBy("point_no")
    shift_m = zeroifnull(get("aside_m", 1))
    vertex = col("vertex")
    north_m, east_m = _metres_per_degree(vertex)
    adjusted_vertex = struct(
        (vertex.latitude + shift_m * col("normal_north") / north_m).alias("latitude"),
        (vertex.longitude + shift_m * col("normal_east") / east_m).alias("longitude"),
    )
    return (
        polylines.join(
            _compute_lateral_offsets(reports, polylines), list(_VERTEX), "left"
        )
        .withColumn("vertex", adjusted_vertex)
        .withColumn("before", coalesce(lag("vertex").over(branch_window), "vertex"))
        .select(
            *_VERTEX,
            "vertex.*",
            F.sum(_distance_between(col("before"), vertex))
            .over(branch_window)
            .alias("along_m"),
            col("point_no").isin(1, col("points")).alias("is_terminus"),
            "run_count",
            zeroifnull("report_count").alias("report_count"),
            (get("aside_m", 2) - get("aside_m", 0)).alias("spread_m"),
        )
    )


def _build_run_legs(reports: DataFrame) -> DataFrame:
    """Return each run's moving legs, with ``start`` and ``stop`` as fractions of the run's length.

    Fixes that imply a long detour are dropped as outliers. A run is split at any leg with an implausible
    speed, which isolates an outlier in the first or last fix.
    """
    run_window = Window.partitionBy(*_RUN).orderBy("vehicle_timestamp")
    part_window = Window.partitionBy(*_RUN, "part").orderBy("vehicle_timestamp")
    full_part_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fix = col("fix")
    prev_fix = col("from")
    next_fix = col("next")
    origin = col("origin")
    detour_m = (
        _distance_between(prev_fix, fix)
        + _distance_between(fix, next_fix)
        - _distance_between(prev_fix, next_fix)
    )
    gap_s = col("vehicle_timestamp") - lag("vehicle_timestamp").over(run_window)
    area_id = lattice_id(
        *[geo_bin(fix[name], AREA_PLACES) for name in POSITION_COLUMNS], AREA_PLACES
    )
    # The signed area swept around the origin (shoelace formula) gives the direction of a circular route.
    (prev_north, prev_east), (north, east) = _offset_m(origin, prev_fix), _offset_m(
        origin, fix
    )
    is_loop = col("first_area") == col("last_area")
    return (
        filter_tracked(reports)
        .dropna(subset=["route_id"])
        .groupBy(*_RUN, "vehicle_timestamp")
        .agg(F.min(struct(*POSITION_COLUMNS)).alias("fix"))
        .withColumns(
            {"from": lag(fix).over(run_window), "next": lead(fix).over(run_window)}
        )
        .where(zeroifnull(detour_m) <= MAX_DETOUR_M)
        .withColumns(
            {
                "from": lag(fix).over(run_window),
                "gap_s": least(gap_s, lit(_MAX_RUN_GAP_S)),
            }
        )
        .withColumn("leg_m", _distance_between(prev_fix, fix))
        .withColumn("is_cut", col("leg_m") * KMH_PER_MPS > col("gap_s") * MAX_SPEED_KMH)
        .withColumn("part", count_if("is_cut").over(run_window))
        .withColumns(
            {
                "origin": first(fix).over(full_part_window),
                "first_area": first(area_id).over(full_part_window),
                "last_area": last(area_id).over(full_part_window),
            }
        )
        .where("leg_m > 0 AND NOT is_cut")
        .withColumns(
            {
                "run_m": F.sum("leg_m").over(full_part_window),
                "stop": F.sum("leg_m").over(part_window)
                / F.sum("leg_m").over(full_part_window),
                "anticlockwise": F.sum(prev_east * north - east * prev_north).over(
                    full_part_window
                )
                > 0,
            }
        )
        .select(
            "route_id",
            isnotnull("trip_id").alias("is_trip"),
            "from",
            "fix",
            "run_m",
            lag("stop", 1, 0.0).over(part_window).alias("start"),
            "stop",
            least("first_area", "last_area").alias("low_end"),
            greatest("first_area", "last_area").alias("high_end"),
            when(is_loop, col("anticlockwise"))
            .otherwise(expr("first_area < last_area"))
            .alias("forward"),
        )
    )


def _rank_candidate_patterns(
    legs: DataFrame, spacing_m: float, min_branch_share: float
) -> DataFrame:
    """Return the candidate branch patterns, with their ``rank`` within the route and number of ``points``."""
    route_window = Window.partitionBy("route_id")
    patterns = (
        legs.where("start = 0")
        .groupBy(*_PATTERN)
        .agg(
            # Down-weight runs without a trip id, since each may span many consecutive trips.
            F.sum(when(col("is_trip"), 100).otherwise(1)).alias("runs"),
            percentile_approx("run_m", 0.5).alias("length_m"),
        )
    )
    # Discount each pattern's first run so that a single run, however long, does not outrank repeated ones.
    weight = greatest(col("runs") - 100, col("runs") / 1000) * col("length_m")
    return (
        patterns.withColumn("weight", weight)
        .withColumn(
            "rank", row_number().over(route_window.orderBy(desc("weight"), *_PATTERN))
        )
        .withColumn("share", col("weight") / F.max("weight").over(route_window))
        .where(
            (col("rank") == 1)
            | ((col("share") >= min_branch_share) & (col("runs") > 200))
        )
        .select(
            *_PATTERN, "rank", (ceil(col("length_m") / spacing_m) + 1).alias("points")
        )
    )


def _build_draft_polylines(legs: DataFrame) -> DataFrame:
    start, stop = (col(name) * (col("points") - 1) for name in ("start", "stop"))
    # Each leg covers the sample indices in (start, stop]. The first leg also covers index 0.
    first_sample_idx = when(start == 0, 0).otherwise(floor(start) + 1)
    sample_idx = col("mark")
    fraction = (sample_idx - start) / (stop - start)
    point_no = (
        when(col("forward"), sample_idx + 1)
        .otherwise(col("points") - sample_idx)
        .cast("int")
    )
    medians = [
        percentile_approx(
            col(f"from.{axis}") * (1 - fraction) + col(f"fix.{axis}") * fraction, 0.5
        ).alias(axis)
        for axis in POSITION_COLUMNS
    ]
    return (
        legs.where(first_sample_idx <= floor(stop))
        .withColumn("mark", explode(sequence(first_sample_idx, floor(stop))))
        .groupBy("route_id", "rank", "points", point_no.alias("point_no"))
        .agg(struct(*medians).alias("vertex"), count("*").alias("run_count"))
    )


def _select_branches(drafts: DataFrame) -> DataFrame:
    """Keep each route's top-ranked draft, plus drafts that overlap higher-ranked ones but also diverge from them."""
    other_drafts = drafts.select(
        "route_id", col("rank").alias("other_rank"), col("vertex").alias("spot")
    )
    overlap_counts = (
        _join_within_corridor(drafts, other_drafts)
        .where("other_rank < rank")
        .groupBy("route_id", "rank")
        .agg(count_distinct("point_no").alias("shared"))
    )
    return (
        drafts.join(overlap_counts, ["route_id", "rank"], "left")
        .where("rank = 1 OR shared < 0.9 * points")
        .withColumn(
            "branch_no",
            dense_rank().over(Window.partitionBy("route_id").orderBy("rank")),
        )
    )


def _with_normals(polylines: DataFrame) -> DataFrame:
    branch_window = Window.partitionBy("route_id", "branch_no").orderBy("point_no")
    prev_vertex, next_vertex = (
        coalesce(window_fn("vertex").over(branch_window), "vertex")
        for window_fn in (lag, lead)
    )
    heading = atan2(*_offset_m(col("before"), col("after")))
    normal = cos(heading).alias("normal_north"), sin(-heading).alias("normal_east")
    with_neighbours = polylines.withColumns(
        {"before": prev_vertex, "after": next_vertex}
    )
    return with_neighbours.select(*_VERTEX, "points", "vertex", "run_count", *normal)


def _compute_lateral_offsets(reports: DataFrame, polylines: DataFrame) -> DataFrame:
    """Match reports to their nearest vertex and return its report count and lateral offset quartiles (``aside_m``)."""
    binned_position = [geo_bin(axis, 4).alias(axis) for axis in POSITION_COLUMNS]
    position_counts = (
        located(reports)
        .dropna(subset=["route_id"])
        .groupBy("route_id", *binned_position)
        .count()
    )
    north, east = _offset_m(col("vertex"), col("spot"))
    lateral_offset_m = F.round(
        north * col("normal_north") + east * col("normal_east")
    ).alias("aside_m")
    return (
        _join_within_corridor(
            polylines,
            position_counts.select(
                "route_id", struct(*POSITION_COLUMNS).alias("spot"), "count"
            ),
        )
        .groupBy("route_id", "spot", "count")
        .agg(
            F.min(struct(hypot(north, east), *_VERTEX, lateral_offset_m)).alias(
                "nearest"
            )
        )
        .select("nearest.*", "count")
        .groupBy(*_VERTEX)
        .agg(
            percentile("aside_m", [0.25, 0.5, 0.75], col("count")).alias("aside_m"),
            F.sum("count").alias("report_count"),
        )
    )


def _join_within_corridor(vertices: DataFrame, positions: DataFrame) -> DataFrame:
    """Spatially join each ``vertex`` to every ``spot`` on the same route within ``CORRIDOR_M``."""

    def with_unit_vector(df: DataFrame, position_col: str) -> DataFrame:
        return df.withColumns(
            unit_vector(*[f"{position_col}.{axis}" for axis in POSITION_COLUMNS])
        )

    vertex_cubes = explode_to_nearby_cubes(
        with_unit_vector(vertices, "vertex"), CORRIDOR_M, CORRIDOR_M
    ).select(*vertices.columns, *CUBE)
    position_cubes = (
        with_unit_vector(positions, "spot")
        .withColumns(containing_cube(CORRIDOR_M))
        .select(*positions.columns, *CUBE)
    )
    return vertex_cubes.join(position_cubes, ["route_id", *CUBE]).where(
        _distance_between(col("vertex"), col("spot")) <= CORRIDOR_M
    )


def _metres_per_degree(position: Column) -> tuple[float, Column]:
    north = math.radians(EARTH_RADIUS_M)
    return north, cos(radians(position.latitude)) * north


def _offset_m(origin: Column, position: Column) -> tuple[Column, Column]:
    """Return the north and east offsets in metres from ``origin`` to a nearby position."""
    north, east = _metres_per_degree(origin)
    return (position.latitude - origin.latitude) * north, (
        position.longitude - origin.longitude
    ) * east


def _distance_between(start: Column, end: Column) -> Column:
    return distance_m(start.latitude, start.longitude, end.latitude, end.longitude)
