"""Unconstrained charging centre placement using k-means on the locations of stationary vehicles."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_min,
    array_position,
    col,
    count,
    desc,
    expr,
    lit,
)

from fleetsite.functions.geo import (
    CELL_COLUMNS,
    distance_m,
    squared_chord_to_metres,
    unit_vector,
)
from fleetsite.functions.speed import is_standing
from fleetsite.operators.reports import located
from fleetsite.operators.spatial import AXES, LatLon, place_at, squared_chords
from fleetsite.workspace import stage

SUMMARY_SIZE = 1_000
# Candidate grid sizes for the summary, in degrees. The finest keeps every cell separate, and
# the coarsest covers the globe with fewer than SUMMARY_SIZE squares.
_SQUARE_SIDES = [0.0005 * 3**level for level in range(11)]
# Squared chord lengths below this (under a centimetre) are treated as rounding error.
_SAME_POSITION_TOLERANCE = 1e-18


def place_charging_centres(
    reports: DataFrame, num_centres: int = 20, seed: int = 0, tolerance: float = 0.001
) -> DataFrame:
    """Return each cell with stationary vehicles, its nearest of ``num_centres`` centres and the distance to it.

    The centres minimise squared distance, weighted by ``standing_reports``. Widely separated towns
    and distant outliers make k-means sensitive to initialisation, so it is restarted several times on a
    coarse summary of bounded size. The best result is refined over all cells until the relative cost
    improvement falls below ``tolerance``. A farthest-first traversal of all cells is also refined if its
    cost is lower, so the result is never worse than that baseline.
    """
    grid_keys = {
        f"squares_{level}": expr(
            f"STRUCT(FLOOR(cluster_lat / {side}D), FLOOR(cluster_lon / {side}D))"
        )
        for level, side in enumerate(_SQUARE_SIDES)
    }
    cells = stage(
        located(reports)
        .where(is_standing())
        .groupBy(*CELL_COLUMNS)
        .agg(count("*").alias("standing_reports"))
        .withColumns(unit_vector(*CELL_COLUMNS)),
        **{name: approx_count_distinct(key) for name, key in grid_keys.items()},
    )
    centres: list[LatLon] = []
    if cells.rows:
        max_summary_size = max(SUMMARY_SIZE, 20 * num_centres)
        finest_key = next(
            key
            for name, key in grid_keys.items()
            if cells.metrics[name] <= max_summary_size
        )
        weights, points, _ = _compute_centroids(
            cells.frame.withColumns({"group": finest_key, "cost": lit(0.0)})
        )
        centres = _refine_centres(
            cells.frame,
            _vectors_to_positions(_best_start(points, weights, num_centres, seed)),
            tolerance,
        )
        baseline = farthest_first_centres(cells.frame, num_centres)
        if _lowest_cost_centres(cells.frame, centres, baseline) is baseline:
            centres = _lowest_cost_centres(
                cells.frame, _refine_centres(cells.frame, baseline, tolerance), baseline
            )

    centre_cols = dict(zip(("centre_lat", "centre_lon"), place_at(centres, "group")))
    return (
        _assign_to_nearest_centre(cells.frame, centres)
        .withColumns(centre_cols)
        .select(
            *CELL_COLUMNS,
            "standing_reports",
            *centre_cols,
            distance_m(*CELL_COLUMNS, *centre_cols).alias("distance_m"),
        )
    )


def farthest_first_centres(cells: DataFrame, num_centres: int) -> list[LatLon]:
    """Select centres by farthest-first traversal from the busiest cell, breaking ties south, then west.

    Each pass collects the ``SUMMARY_SIZE`` farthest cells to the driver. Centres are selected from that
    batch for as long as the next one is guaranteed to be farther than every uncollected cell.
    """
    centres = [
        tuple(
            cells.orderBy(desc("standing_reports"), *CELL_COLUMNS)
            .select(*CELL_COLUMNS)
            .first()
        )
    ]
    while len(centres) < num_centres:
        farthest_df = (
            _assign_to_nearest_centre(cells, centres)
            .where(col("cost") > _SAME_POSITION_TOLERANCE)
            .orderBy(desc("cost"), *CELL_COLUMNS)
        )
        candidates = np.array(
            sorted(farthest_df.select(*CELL_COLUMNS, *AXES, "cost").take(SUMMARY_SIZE))
        )
        if not len(candidates):
            break
        points = candidates[:, 2:5]
        min_sq_dists = candidates[:, 5]
        uncollected_bound = (
            min_sq_dists.min()
            if len(candidates) == SUMMARY_SIZE
            else _SAME_POSITION_TOLERANCE
        )
        while True:
            farthest_index = min_sq_dists.argmax()
            centres.append(tuple(candidates[farthest_index, :2].tolist()))
            min_sq_dists = np.minimum(
                min_sq_dists, ((points - points[farthest_index]) ** 2).sum(axis=1)
            )
            if len(centres) == num_centres or min_sq_dists.max() <= uncollected_bound:
                break
    return centres


def _lowest_cost_centres(cells: DataFrame, *candidates: list[LatLon]) -> list[LatLon]:
    """Return the first candidate with the lowest weighted sum of squared great-circle distances."""
    cost = F.sum(col("standing_reports") * squared_chord_to_metres("cost") ** 2)
    return min(
        candidates,
        key=lambda centres: _assign_to_nearest_centre(cells, centres)
        .agg(cost)
        .first()[0],
    )


def _assign_to_nearest_centre(cells: DataFrame, centres: list[LatLon]) -> DataFrame:
    nearest_index = (array_position("chords", array_min("chords")) - 1).cast("int")
    distances_df = cells.withColumn("chords", squared_chords(centres))
    return distances_df.withColumns(
        {"group": nearest_index, "cost": array_min("chords")}
    )


def _compute_centroids(cells: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the total weight, centroid and total weighted ``cost`` per ``group``. Assumes few groups."""
    weight = col("standing_reports")
    sums = [F.sum(weight), *[F.sum(col(name) * weight) for name in (*AXES, "cost")]]
    rows = np.array(
        [row[1:] for row in sorted(cells.groupBy("group").agg(*sums).collect())]
    )
    return rows[:, 0], rows[:, 1:4] / rows[:, :1], rows[:, 4]


def _refine_centres(
    cells: DataFrame, centres: list[LatLon], tolerance: float
) -> list[LatLon]:
    previous_cost = np.inf
    while True:
        _, centroids, costs = _compute_centroids(
            _assign_to_nearest_centre(cells, centres)
        )
        centres = _vectors_to_positions(centroids)
        if costs.sum() >= previous_cost * (1 - tolerance):
            return centres
        previous_cost = costs.sum()


def _vectors_to_positions(vectors: np.ndarray) -> list[LatLon]:
    x, y, z = vectors.T
    degrees = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]).T
    # Round to nine decimals (0.1 mm) so the centre of a single-cell cluster matches that cell exactly.
    return [
        (round(latitude, 9), round(longitude, 9))
        for latitude, longitude in degrees.tolist()
    ]


def _best_start(
    points: np.ndarray, weights: np.ndarray, num_centres: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost k-means solution from one farthest-first and 15 k-means++ initialisations."""
    rng = np.random.default_rng(seed)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum((points[:, [axis]] - centres[:, axis]) ** 2 for axis in range(3))

    def select_greedy_kmeanspp(min_sq_dists: np.ndarray) -> int:
        candidates = rng.choice(
            len(points), size=4, p=weights * min_sq_dists / (weights @ min_sq_dists)
        )
        return candidates[
            np.argmin(
                weights
                @ np.minimum(
                    squared_distances(points[candidates]), min_sq_dists[:, None]
                )
            )
        ]

    def run_kmeans(select_next: Callable[[np.ndarray], int]) -> np.ndarray:
        centre_indices = [np.argmax(weights)]
        min_sq_dists = squared_distances(points[centre_indices])[:, 0]
        while len(centre_indices) < num_centres and min_sq_dists.any():
            centre_indices.append(select_next(min_sq_dists))
            min_sq_dists = np.minimum(
                min_sq_dists, squared_distances(points[centre_indices[-1:]])[:, 0]
            )
        centres = points[centre_indices]
        for _ in range(50):
            member_weights = (
                np.eye(len(centres))[squared_distances(centres).argmin(axis=1)].T
                * weights
            )
            member_weights = member_weights[member_weights.any(axis=1)]
            centres, previous_centres = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True),
                centres,
            )
            if np.array_equal(centres, previous_centres):
                break
        return centres

    solutions = map(run_kmeans, [np.argmax] + [select_greedy_kmeanspp] * 15)
    return min(
        solutions, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
