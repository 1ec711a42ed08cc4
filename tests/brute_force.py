"""Brute-force, single-machine reference implementations of the spatial and graph algorithms."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict

import numpy as np

from fleetsite.plans.statements import build_statement
from tests.compare import as_tuples, run_sql

LatLon = tuple[float, float]


def select(sql: str, data_dir: str, source: str = "history") -> list[tuple]:
    """Run ``sql`` with the statement named ``source`` available as a CTE."""
    return as_tuples(
        run_sql(f"WITH {source} AS ({build_statement(source)}) {sql}", data_dir)
    )


def cell_counts(data_dir: str, condition: str = "true") -> dict[LatLon, int]:
    sql = f"SELECT cluster_lat, cluster_lon, count(*) FROM history WHERE located AND {condition} GROUP BY ALL"
    return {(lat, lon): count for lat, lon, count in sorted(select(sql, data_dir))}


def demand_series(data_dir: str) -> dict[int, float]:
    return dict(
        row[:2]
        for row in as_tuples(run_sql(build_statement("grid_demand_series"), data_dir))
    )


def pairwise_distances(points_a: list[LatLon], points_b: list[LatLon]) -> np.ndarray:
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians(points_a).T[:, :, None],
        np.radians(points_b).T,
    )
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * np.arcsin(np.sqrt(np.minimum(1, np.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def component_labels(adjacency: np.ndarray) -> list[int]:
    labels = [-1] * len(adjacency)
    for root in range(len(adjacency)):
        stack = [root]
        while stack:
            node = stack.pop()
            if labels[node] < 0:
                labels[node] = root
                stack.extend(np.flatnonzero(adjacency[node]))
    return labels


def hubs(counts: dict[LatLon, int]) -> list[tuple]:
    total = sum(counts.values())
    dense_cells = [
        cell for cell, count in counts.items() if count * len(counts) >= total
    ]
    grid_coords = np.rint(np.array(dense_cells) * 1000)
    components = defaultdict(list)
    for cell, label in zip(
        dense_cells,
        component_labels(np.abs(grid_coords[:, None] - grid_coords).max(axis=2) <= 1),
    ):
        components[label].append(cell)
    rows = []
    for cells in components.values():
        peak_cell = min(cells, key=lambda cell: (-counts[cell], cell))
        rows += [
            (*cell, counts[cell], *peak_cell, len(cells), sum(map(counts.get, cells)))
            for cell in cells
        ]
    return rows


def dbscan(counts: dict[LatLon, int], radius_m: float, min_reports: int) -> list[tuple]:
    points = sorted(counts)
    in_radius = pairwise_distances(points, points) <= radius_m
    is_core = in_radius @ np.array([counts[point] for point in points]) >= min_reports
    labels = np.array(component_labels(in_radius & is_core & is_core[:, None]))
    rows = []
    for index, point in enumerate(points):
        neighbor_labels = labels[in_radius[index] & is_core]
        role = (
            "core" if is_core[index] else "border" if len(neighbor_labels) else "noise"
        )
        label = points[neighbor_labels.min()] if len(neighbor_labels) else (None, None)
        rows.append((*point, counts[point], role, *label))
    return rows


def max_coverage(counts: dict[LatLon, int], max_sites: int = 10) -> list[tuple]:
    cells = sorted(counts)
    in_radius = pairwise_distances(cells, cells) <= 500
    uncovered = np.array([counts[cell] for cell in cells])
    total, rows = uncovered.sum(), []
    while len(rows) < max_sites and uncovered.any():
        gains = in_radius @ uncovered
        best = gains.argmax()
        uncovered[in_radius[best]] = 0
        rows.append(
            (
                len(rows) + 1,
                *cells[best],
                int(gains[best]),
                float(1 - uncovered.sum() / total),
            )
        )
    return rows


def spaced_sites(ranked_sites: list[tuple]) -> list[tuple]:
    selected_sites = ranked_sites[:1]
    for site in ranked_sites[1:]:
        if (
            pairwise_distances(
                [site[:2]], [other[:2] for other in selected_sites]
            ).min()
            > 500
        ):
            selected_sites.append(site)
    return selected_sites


def flow_rank(flows: list[tuple]) -> list[tuple]:
    legs_in, legs_out = Counter(), Counter()
    for flow in flows:
        legs_out[flow[:2]] += flow[4]
        legs_in[flow[2:4]] += flow[4]
    nodes = legs_in.keys() | legs_out.keys()
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes, sum(rank[n] for n in nodes if not legs_out[n]) / len(nodes)
        )
        for flow in flows:
            contributions[flow[2:4]] += rank[flow[:2]] * flow[4] / legs_out[flow[:2]]
        rank = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    return [(*node, legs_in[node], legs_out[node], rank[node]) for node in nodes]


def distances_to_sites(flows: list[tuple], site_areas: list[LatLon]) -> list[tuple]:
    incoming_edges = defaultdict(list)
    for flow in flows:
        incoming_edges[flow[2:4]].append(
            (flow[:2], round(pairwise_distances([flow[:2]], [flow[2:4]])[0, 0]))
        )
    queue = [(0, rank, area) for rank, area in enumerate(site_areas, start=1)]
    settled = {}
    while queue:
        distance_m, rank, area = heapq.heappop(queue)
        if area not in settled:
            settled[area] = distance_m, rank
            for origin, length_m in incoming_edges[area]:
                heapq.heappush(queue, (distance_m + length_m, rank, origin))
    areas = {*site_areas, *(flow[:2] for flow in flows), *(flow[2:4] for flow in flows)}
    return [(*area, *settled.get(area, (None, None))) for area in areas]


def farthest_first_cost(counts: dict[LatLon, int], k: int = 20) -> float:
    cells = sorted(counts)
    weights = np.array([counts[cell] for cell in cells])
    min_distances = pairwise_distances(cells, [cells[weights.argmax()]])[:, 0]
    for _ in range(k - 1):
        min_distances = np.minimum(
            min_distances,
            pairwise_distances(cells, [cells[min_distances.argmax()]])[:, 0],
        )
    return weights @ min_distances**2
