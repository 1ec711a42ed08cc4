"""Test inferred route corridors against known road geometry and held-out reports."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetsite.operators.corridors import infer_route_corridors
from fleetsite.plans.inputs import CUTOFF, read_report_history
from tests.brute_force import pairwise_distances, select
from tests.builders import HOUR, MONDAY, make_annotated_reports, make_report
from tests.compare import assert_same_rows

ROADS = {
    "corner": [(53.30, -6.30), (53.34, -6.30), (53.34, -6.233)],
    "loop": [
        (53.30, -6.30),
        (53.32, -6.30),
        (53.32, -6.267),
        (53.30, -6.267),
        (53.30, -6.30),
    ],
}


def interpolate_positions(vertices, fractions):
    knots = np.linspace(0, 1, len(vertices))
    return list(
        zip(*(np.interp(fractions, knots, axis) for axis in np.array(vertices).T))
    )


@pytest.mark.parametrize("road", ROADS.values(), ids=ROADS)
def test_recovers_known_road_from_noisy_trips(spark, road):
    rng, rows = random.Random(6), []
    for trip in range(24):
        fractions = [0, *sorted(rng.random() for _ in range(60)), 1]
        # Reverse every other trip and truncate every fifth.
        fractions = fractions[:: (-1) ** trip][: 25 if trip % 5 == 0 else None]
        for index, (latitude, longitude) in enumerate(
            interpolate_positions(road, fractions)
        ):
            outlier_offset = 0.05 if rng.random() < 0.02 else 0
            position = (
                latitude + rng.gauss(outlier_offset, 5e-5),
                longitude + rng.gauss(0, 8e-5),
            )
            # Inject synthetic errors: swap latitude and longitude in a trip's first or last report.
            if (trip, index) in [(1, 0), (2, len(fractions) - 1)]:
                position = position[::-1]
            time = MONDAY + trip * HOUR + 30 * index
            rows.append(
                make_report("bus", time, position, route_id="R", trip_id=str(trip))
            )

    corridor = (
        infer_route_corridors(make_annotated_reports(spark, rows))
        .orderBy("point_no")
        .collect()
    )
    vertices = [(row.latitude, row.longitude) for row in corridor]
    assert (
        pairwise_distances(
            vertices, interpolate_positions(road, np.linspace(0, 1, 2000))
        )
        .min(axis=1)
        .max()
        < 80
    )
    termini = [(row.latitude, row.longitude) for row in corridor if row.is_terminus]
    assert pairwise_distances(termini, [road[0], road[-1]]).diagonal().max() < 20
    assert corridor[-1].along_m == pytest.approx(
        pairwise_distances(road[:-1], road[1:]).trace(), rel=0.04
    )


def make_trip_reports(road, num_trips, first_trip=0, **fields):
    indexed_positions = list(
        enumerate(interpolate_positions(road, np.linspace(0, 1, 41)))
    )
    return [
        make_report(
            str(trip),
            MONDAY + 60 * index,
            position,
            **{"route_id": "R", "trip_id": "T", **fields},
        )
        for trip in range(first_trip, first_trip + num_trips)
        for index, position in indexed_positions
    ]


def test_partial_trips_and_anonymous_reports_shift_corridor(spark):
    road = [(53.30, -6.30), (53.34, -6.30)]
    diversion = [(53.315, -6.299), (53.325, -6.299)]
    rows = make_trip_reports(road, 3) + [
        make_report(None, None, position, route_id="R")
        for position in interpolate_positions(diversion, np.linspace(0, 1, 400))
    ]
    corridor = (
        infer_route_corridors(make_annotated_reports(spark, rows)).toArrow().to_pandas()
    )
    assert corridor[
        corridor.latitude.between(53.316, 53.324)
    ].longitude.to_numpy() == pytest.approx(-6.299, abs=2e-5)
    assert corridor[corridor.latitude < 53.313].longitude.to_numpy() == pytest.approx(
        -6.30, abs=2e-5
    )


def test_fork_creates_branch_but_short_turn_does_not(spark):
    main = ROADS["corner"]
    fork = [*ROADS["corner"][:2], (53.34, -6.36)]
    rows = (
        make_trip_reports(main, 6)
        + make_trip_reports(fork, 4, 10)
        + make_trip_reports(main[:2], 5, 20)
        + make_trip_reports(fork, 2, 30, route_id="S", trip_id=None)
    )
    endpoints_df = infer_route_corridors(make_annotated_reports(spark, rows)).where(
        "is_terminus AND point_no > 1"
    )
    actual = endpoints_df.select("route_id", "branch_no", F.round("longitude", 3))
    assert_same_rows(actual, [("R", 1, -6.233), ("R", 2, -6.36), ("S", 1, -6.36)])


def test_infers_accurate_corridor_for_every_route_in_large_fleet(spark, tables_root):
    data_dir = f"{tables_root}/sf0.1"
    corridors = (
        infer_route_corridors(read_report_history(spark, data_dir))
        .toArrow()
        .to_pandas()
        .sort_values("point_no")
    )
    sql = """
        SELECT route_id, list([latitude, longitude] ORDER BY vehicle_timestamp) FROM history
        WHERE located AND route_id IS NOT NULL GROUP BY route_id, vehicle_id, trip_id, start_date
    """
    trips = defaultdict(list)
    for route, positions in select(sql, data_dir):
        trips[route].append(positions)
    assert set(corridors.route_id) == set(trips)
    for route, corridor in corridors.groupby("route_id"):
        trip_lengths = [
            pairwise_distances(trip[:-1], trip[1:]).trace()
            for trip in trips[route]
            if 1 < len(trip) < 500
        ]
        assert corridor.along_m.max() == pytest.approx(
            np.median(trip_lengths), rel=0.25
        ), route
        distances = pairwise_distances(
            sum(trips[route], []), corridor[["latitude", "longitude"]].to_numpy()
        ).min(axis=1)
        assert np.mean(distances <= 200) >= 0.8, route


def test_held_out_reports_are_close_to_inferred_corridors(spark, sample_dir):
    train_df = read_report_history(spark, sample_dir).where(
        col("vehicle_timestamp") < CUTOFF
    )
    corridors = (
        infer_route_corridors(train_df).toArrow().to_pandas().sort_values("point_no")
    )
    sql = f"""
        SELECT route_id, list([latitude, longitude]) FROM history
        WHERE located AND timed AND trip_id IS NOT NULL AND vehicle_timestamp >= {CUTOFF} GROUP BY ALL
    """
    holdout = dict(select(sql, sample_dir))
    distances = []
    for route, corridor in corridors[corridors.route_id.isin(holdout)].groupby(
        "route_id"
    ):
        polyline = interpolate_positions(
            corridor[["latitude", "longitude"]].to_numpy(), np.linspace(0, 1, 1000)
        )
        distances.extend(pairwise_distances(holdout[route], polyline).min(axis=1))
    assert len(distances) > 1000
    assert np.median(distances) < 25
    assert np.mean(np.array(distances) < 100) > 0.9
