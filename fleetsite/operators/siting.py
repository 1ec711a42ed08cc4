"""Select a network of charging sites and measure how well it covers the fleet."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from fleetsite.functions.geo import (
    CELL_COLUMNS,
    CELL_PLACES,
    POSITION_COLUMNS,
    metres_to_chord,
    lattice_position_columns,
    unit_vector,
)
from fleetsite.operators.hubs import occupied_points
from fleetsite.operators.movement import (
    deduplicate_fixes,
    build_steps,
    vehicle_day_window,
)
from fleetsite.operators.reports import located
from fleetsite.operators.sites import site_order, site_scores, site_totals
from fleetsite.operators.spatial import (
    AXES,
    CUBE,
    LatLon,
    containing_cube,
    explode_to_nearby_cubes,
    place_at,
    squared_chords,
    with_nearest,
    with_neighbours,
)
from fleetsite.workspace import materialize, stage

_SELECTED_SITES_SCHEMA = pa.schema(
    {
        "pick_no": pa.int32(),
        "point": pa.int64(),
        "new_reports": pa.int64(),
        "covered_share": pa.float64(),
    }
)


def select_sites_max_coverage(
    reports: DataFrame, max_sites: int = 10, radius_m: float = 500, leaders: int = 200
) -> DataFrame:
    """Greedily select the cells that each cover the most uncovered reports within ``radius_m``.

    Each cell's neighbours are materialized once. A pass scans that table, without a shuffle, to shortlist
    the top ``leaders`` candidates by marginal gain. Gains never increase, so selecting from the shortlist
    is exact until its best candidate ranks below the last one's original gain; then a new pass starts.
    """
    cells = occupied_points(reports)
    total_reports = cells.metrics["reports"] or 0
    candidates = materialize(with_neighbours(cells.frame, radius_m))
    covered: set[int] = set()
    selected: list[int] = []
    gains: list[int] = []

    def score_candidate(candidate: Row) -> tuple[int, int]:
        neighbours = zip(candidate.points, candidate.counts)
        return (
            sum(count for point, count in neighbours if point not in covered),
            -candidate.point,
        )

    shortlist: list[Row] = []
    while len(selected) < max_sites and sum(gains) < total_reports:
        if not shortlist or max(map(score_candidate, shortlist)) < (
            shortlist[-1].gain,
            -shortlist[-1].point,
        ):
            shortlist = _top_candidates_by_gain(candidates, covered, leaders)
        best = max(shortlist, key=score_candidate)
        selected.append(best.point)
        gains.append(score_candidate(best)[0])
        covered.update(best.points)
    columns = [
        range(1, len(selected) + 1),
        selected,
        gains,
        [cum_gain / total_reports for cum_gain in accumulate(gains)],
    ]
    return reports.sparkSession.createDataFrame(
        pa.table(columns, _SELECTED_SITES_SCHEMA)
    ).select(
        "pick_no",
        *lattice_position_columns("point", CELL_COLUMNS, CELL_PLACES),
        "new_reports",
        "covered_share",
    )


def _top_candidates_by_gain(
    candidates: DataFrame, covered: set[int], top_n: int
) -> list[Row]:
    covered_sql = ", ".join(f"{point}L" for point in covered) or "NULL"
    gain = expr(
        f"AGGREGATE(neighbours, 0L, (n, c) -> n + IF(c.point IN ({covered_sql}), 0, c.report_count))"
    )
    neighbour_cols = {
        "points": col("neighbours.point"),
        "counts": col("neighbours.report_count"),
    }
    scored_candidates = candidates.withColumns({"gain": gain, **neighbour_cols}).drop(
        "neighbours"
    )
    return scored_candidates.orderBy(desc("gain"), "point").take(top_n)


def select_spaced_sites(
    reports: DataFrame, spacing_m: float = 500, tile_m: float = 20_000
) -> DataFrame:
    """Select cells in rank order, skipping any within ``spacing_m`` of an already selected cell.

    The result matches the sequential greedy algorithm. Each map tile processes its own cells along with
    those in its buffer zone, and defers only cells whose outcome depends on another tile. Passes repeat
    on the undecided cells, which lie along tile borders, until none remain.
    """
    output_cols = [*CELL_COLUMNS, "mean_viability", "report_count"]
    sort_keys = {f"order_{index}": key for index, key in enumerate(site_order())}
    pending = (
        site_scores(site_totals(reports))
        .select(*output_cols)
        .withColumns(
            {**sort_keys, **unit_vector(*CELL_COLUMNS), "accepted": lit(False)}
        )
    )
    in_own_tile = struct(*CUBE) == struct(*containing_cube(tile_m).values())
    sort_cols = list(sort_keys)
    spacing_chord = metres_to_chord(spacing_m)
    schema = pending.schema.toNullable()

    def process_tile(tile: pa.Table) -> pa.Table:
        return _select_sites_in_tile(
            tile.sort_by([(name, "ascending") for name in sort_cols]), spacing_chord
        )

    sites = None
    while True:
        tiles = explode_to_nearby_cubes(pending, tile_m, spacing_m).withColumn(
            "at_home", in_own_tile
        )
        pass_result = stage(
            tiles.groupBy(*CUBE).applyInArrow(process_tile, schema),
            open=count_if(~col("accepted")),
        )
        accepted = pass_result.frame.where("accepted").select(*output_cols)
        sites = accepted if sites is None else sites.unionByName(accepted)
        if not pass_result.metrics["open"]:
            return sites
        pending = pass_result.frame


def _select_sites_in_tile(cells: pa.Table, spacing_chord: float) -> pa.Table:
    """Return a tile's newly accepted and still undecided cells. ``cells`` must be sorted best first.

    The input includes the cells accepted in the previous pass so that they can block their neighbours.
    """
    x, y, z = (cells[axis].to_numpy() for axis in AXES)
    in_own_tile, already_accepted = (
        cells[name].to_numpy() for name in ("at_home", "accepted")
    )
    blocked = np.zeros_like(already_accepted)
    deferred = ~in_own_tile & ~already_accepted
    for index in range(len(x)):
        if blocked[index]:
            continue
        lower_ranked = slice(index + 1, None)
        squared_dist = (
            (x[lower_ranked] - x[index]) ** 2
            + (y[lower_ranked] - y[index]) ** 2
            + (z[lower_ranked] - z[index]) ** 2
        )
        is_undecided = deferred[index] and not already_accepted[index]
        (deferred if is_undecided else blocked)[lower_ranked] |= (
            squared_dist <= spacing_chord**2
        )
    flagged_cells = cells.drop_columns(["accepted", "at_home", *CUBE]).append_column(
        "accepted", [~deferred]
    )
    return flagged_cells.filter(in_own_tile & ~blocked & ~already_accepted)


def site_catchment(
    reports: DataFrame, sites: Sequence[LatLon], radius_m: int = 1000
) -> DataFrame:
    """Aggregate reports by the nearest of ``sites``, given in rank order. Rank 0 means no site within ``radius_m``."""
    site_rank = when(col("nearest_m") <= radius_m, col("nearest")).otherwise(0)
    measures = {
        "report_count": F.count("*"),
        "distinct_vehicles": count_distinct("vehicle_id"),
        "distinct_routes": count_distinct("route_id"),
        "mean_distance_m": avg("nearest_m"),
    }
    return (
        with_nearest(
            located(reports).select(*POSITION_COLUMNS, "vehicle_id", "route_id"),
            POSITION_COLUMNS,
            sites,
        )
        .groupBy(site_rank.alias("site_rank"))
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .withColumns(dict(zip(CELL_COLUMNS, place_at(sites, col("site_rank") - 1))))
        .select("site_rank", *CELL_COLUMNS, *measures)
    )


def range_between_sites(
    reports: DataFrame, sites: Sequence[LatLon], radius_m: float = 200
) -> DataFrame:
    """Compute each vehicle's required range: the longest distance it drives without passing a site.

    Each day is aggregated to the distance before its first site, the distance after its last, and the
    longest segment in between. Segments that span days are reconstructed from those daily aggregates.
    """
    is_near_site = array_min(squared_chords(sites)) <= metres_to_chord(radius_m) ** 2
    prior_fixes_window = vehicle_day_window().rowsBetween(Window.unboundedPreceding, -1)
    segment_m = col("metres")
    daily_totals = (
        build_steps(deduplicate_fixes(reports))
        .withColumns(unit_vector(*POSITION_COLUMNS))
        .withColumn("at_site", is_near_site.eqNullSafe(True))
        .withColumn("stretch", count_if("at_site").over(prior_fixes_window))
        .groupBy("vehicle_id", "day", "stretch")
        .agg(
            coalesce(F.sum("leg_m"), lit(0.0)).alias("metres"),
            bool_or("at_site").alias("ends_at_site"),
        )
        .groupBy("vehicle_id", "day")
        .agg(
            count_if("ends_at_site").alias("site_fixes"),
            F.sum(segment_m).alias("total_m"),
            F.max(segment_m).alias("longest_m"),
            F.sum(when(col("stretch") == 0, segment_m)).alias("head_m"),
            F.sum(when(col("ends_at_site"), segment_m)).alias("until_last_site_m"),
        )
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("day")
    prior_days_window = vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    odometer = col("odometer_m")
    last_site_odometer = F.max(odometer + col("until_last_site_m")).over(
        prior_days_window
    )
    longest_segment_m = least(
        F.max(greatest("longest_m", "carried_m")), F.sum("total_m")
    )
    return (
        daily_totals.withColumn(
            "odometer_m", coalesce(F.sum("total_m").over(prior_days_window), lit(0.0))
        )
        .withColumn(
            "carried_m",
            odometer - coalesce(last_site_odometer, lit(0.0)) + col("head_m"),
        )
        .groupBy("vehicle_id")
        .agg(
            F.sum("site_fixes").alias("site_fixes"),
            (F.sum("total_m") / 1000).alias("distance_km"),
            (longest_segment_m / 1000).alias("longest_stretch_km"),
        )
    )
