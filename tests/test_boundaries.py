"""Hand-computed boundary tests for each query's thresholds and tie-breaking rules."""

from __future__ import annotations

import json
import math
from datetime import date

import pytest

from fleetsite.plans import dashboard, datasets, grid, movement, quality
from fleetsite.plans.inputs import CUTOFF
from tests.builders import (
    DAY,
    HOUR,
    MONDAY,
    make_grid_body,
    make_grid_poll,
    make_report,
    make_feed_file,
    write_tables,
)
from tests.compare import assert_same_rows

HERE = (53.35, -6.26)
NORTH = (53.36, -6.26)
FAR = (54.35, -6.26)
# Distance from HERE to NORTH, in metres.
STEP_M = math.radians(0.01) * 6_371_000
MON, TUE = date(2024, 11, 4), date(2024, 11, 5)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, reports, expected, **tables):
        assert_same_rows(
            query(spark, write_tables(tmp_path, vehicle_reports=reports, **tables)),
            expected,
        )

    return assert_query_result


def seen(vehicle, seconds, at=HERE, **fields):
    """Build one report per offset in ``seconds``, relative to Monday 00:00."""
    return [make_report(vehicle, MONDAY + offset, at, **fields) for offset in seconds]


def metered(*readings):
    return [
        make_grid_poll(
            1,
            MONDAY,
            make_grid_body(*[(MONDAY + offset, value) for offset, value in readings]),
        )
    ]


def test_dwell_sessions(check):
    rows = (
        seen("over midnight", [-150, 150, 150])
        + seen("short", [0, 299])
        + seen("silent", [0, 301, 601])
    )
    rows += seen("moved", [0, 400]) + seen("moved", [200], NORTH) + seen(None, [0, 300])
    rows += (
        seen("lost once", [0, 300])
        + seen("lost once", [100], (0.0, 0.0))
        + seen("lost once", [300], NORTH)
    )
    starts = {"over midnight": -150, "silent": 301, "lost once": 0}
    expected = [
        (vehicle, MONDAY + start, MONDAY + start + 300, *HERE, 300, 2)
        for vehicle, start in starts.items()
    ]
    check(movement.dwell_sessions, rows, expected)


def test_derived_speeds(check):
    rows = seen("a", [-100, 501]) + seen("a", [200, 531], NORTH)
    expected = [
        ("a", MONDAY - 100, *HERE, None, None, None, False),
        ("a", MONDAY + 200, *NORTH, 300, STEP_M, STEP_M / 300 * 3.6, False),
        ("a", MONDAY + 501, *HERE, 301, STEP_M, None, False),
        ("a", MONDAY + 531, *NORTH, 30, STEP_M, STEP_M / 30 * 3.6, True),
    ]
    check(movement.derived_speeds, rows, expected)


def test_derived_speeds_drops_duplicate_and_invalid_reports(check):
    invalid_rows = seen(None, [0, 30]) + [
        make_report("", None),
        make_report("", 0),
        make_report("", 2**63 - 1),
    ]
    invalid_rows += [
        make_report("", MONDAY + 5, position)
        for position in [(None, 1.0), (math.nan, 1.0), (0.0, 1.0), (91.0, 1.0)]
    ]
    rows = seen("", [-1, 3 * DAY, 3 * DAY], NORTH) + seen("", [-1, -1]) + seen(" ", [0])
    expected = [
        ("", MONDAY - 1, *HERE, None, None, None, False),
        ("", MONDAY + 3 * DAY, *NORTH, 3 * DAY + 1, STEP_M, None, False),
        (" ", MONDAY, *HERE, None, None, None, False),
    ]
    check(movement.derived_speeds, rows + invalid_rows, expected)
    check(movement.derived_speeds, invalid_rows, [])
    check(movement.derived_speeds, [], [])


def test_vehicle_daily_distance(check):
    # Legs in order: spans midnight, stationary, exceeds the maximum time gap, 133 km/h, and 129 km/h.
    rows = seen("a", [DAY - 100, DAY + 561, DAY + 622]) + seen(
        "a", [DAY + 200, DAY + 260, DAY + 591], NORTH
    )
    check(
        movement.vehicle_daily_distance, rows, [("a", TUE, 3, 2 * STEP_M / 1000, 391)]
    )


def test_area_flows(check):
    rows = (
        seen("a", [0, 400, 410])
        + seen("a", [300, 711], NORTH)
        + seen("b", [0])
        + seen("b", [100], (53.355, -6.26))
    )
    check(
        movement.area_flows,
        rows,
        [(*HERE, *NORTH, 2, 2, 200.0), (*NORTH, *HERE, 1, 1, 100.0)],
    )


def test_trip_layovers(check):
    day = {"start_date": "20241104"}
    rows = seen(
        "a", [0, 0, 600], trip_id="1", route_id="R2", start_time_raw="25:15:00", **day
    )
    rows += seen(
        "a", [300], trip_id="1", route_id="R10", start_time_raw="7:00:00", **day
    )
    rows += seen("a", [500], trip_id="2", **day) + seen("a", [900], **day)
    rows += seen(
        "a", [DAY], trip_id="1", start_date="2024-11-05", start_time_raw="00:00:00"
    )
    expected = [
        (
            "a",
            "20241104",
            "1",
            "R10",
            MONDAY,
            MONDAY + 600,
            3,
            MONDAY + 25 * HOUR + 900,
            -100,
        ),
        ("a", "20241104", "2", None, MONDAY + 500, MONDAY + 500, 1, None, DAY - 500),
        ("a", "2024-11-05", "1", None, MONDAY + DAY, MONDAY + DAY, 1, None, None),
    ]
    check(movement.trip_layovers, rows, expected)


def test_site_charging_capacity(check):
    rows = (
        seen("a", [-200, 100, 1000, 1300])
        + seen("b", [-100, 200])
        + seen("c", [100, 400])
    )
    check(
        movement.site_charging_capacity,
        rows,
        [(*HERE, 4, 3, 1200, 900, 2, MONDAY - 100)],
    )


def test_off_duty_parking_sites(check):
    rows = (
        seen("a", [0, 14_400, 28_799])
        + seen("b", [0])
        + seen("b", [DAY], (53.3517, -6.26))
    )
    rows += seen("drifted", [0]) + seen("drifted", [DAY], (53.3519, -6.26))
    check(movement.off_duty_parking_sites, rows, [(*HERE, 2, 2, 14_400 + DAY, 14_400)])


def test_offpeak_charging_windows(check):
    demand = metered(
        *[(900 * slot, 10 if slot < 8 else 5) for slot in range(24) if slot != 20]
    )
    rows = (
        seen("fits", [0, 14_400])
        + seen("early", [-1, 14_399])
        + seen("late", [10_801, DAY])
    )
    expected = [
        ("fits", MONDAY, MONDAY + 14_400, MONDAY + 7200, 5.0),
        ("early", MONDAY - 1, MONDAY + 14_399, MONDAY + 6300, 5.625),
        ("late", MONDAY + 10_801, MONDAY + DAY, None, None),
        ("tied", MONDAY - DAY, MONDAY + DAY, MONDAY + 7200, 5.0),
    ]
    check(
        grid.offpeak_charging_windows,
        rows + seen("tied", [-DAY, DAY]),
        expected,
        grid_polls=demand,
    )


def test_site_grid_exposure(check):
    rows = (
        seen(None, [-1, 0, 899, 900, 4500, 4501], speed=0.0)
        + seen("a", [0])
        + seen("a", [-1], FAR, speed=0.001)
    )
    expected = [(*HERE, 6, 4, 20.0, 30.0), (*FAR, 1, 0, None, None)]
    check(
        grid.site_grid_exposure, rows, expected, grid_polls=metered((0, 10), (900, 30))
    )


def test_upsert_latest_positions(check):
    rows = (
        seen("a", [0], FAR, feed_timestamp=CUTOFF)
        + seen("a", [9], NORTH)
        + seen("a", [9], feed_timestamp=None)
    )
    rows += (
        seen("b", [0], NORTH)
        + seen("b", [0])
        + seen("b", [99], (0.0, 0.0))
        + seen(None, [0])
    )
    expected = [
        ("a", MONDAY + 9, MONDAY + 19, *NORTH, MONDAY),
        ("b", MONDAY, MONDAY + 10, *HERE, MONDAY),
    ]
    check(datasets.upsert_latest_positions, rows, expected)


def test_deduplicate_reports(check):
    rows = [
        make_report("a", 0, (latitude, 1.0), feed_timestamp=5)
        for latitude in (None, math.nan, 9.0)
    ]
    rows += [
        make_report("a", 0, (1.0, 1.0), feed_timestamp=feed_ts) for feed_ts in (None, 7)
    ]
    rows += [make_report("", 0, feed_timestamp=None)] * 2 + [
        make_report(None, 0),
        make_report("a", None),
    ]
    expected = [
        ("a", 0, 5, 9.0, 1.0, 5.0, 5, 7, True),
        ("", 0, None, *HERE, 5.0, 2, None, False),
    ]
    check(quality.deduplicate_reports, rows, expected)


def test_deduplicate_edge_cases_among_mostly_unique_reports(check):
    null_key_rows = [make_report(None, 0), make_report(None, 0), make_report("a", None)]
    rows = [
        make_report("a", -1, (latitude, 1.0), feed_timestamp=5)
        for latitude in (None, math.nan, 9.0)
    ]
    rows += [make_report("", 0, (None, None), None, feed_timestamp=None)] * 2 + seen(
        "b", range(10)
    )
    expected = [
        ("a", -1, 5, 9.0, 1.0, 5.0, 3, 5, True),
        ("", 0, None, None, None, None, 2, None, False),
    ]
    expected += [
        ("b", time, time + 10, *HERE, 5.0, 1, time + 10, False)
        for time in range(MONDAY, MONDAY + 10)
    ]
    check(quality.deduplicate_reports, rows + null_key_rows, expected)
    check(quality.deduplicate_reports, null_key_rows, [])
    check(quality.deduplicate_reports, [], [])


def test_feed_coverage_gaps(check):
    times = [
        None,
        0,
        MONDAY - 295,
        MONDAY - 100,
        MONDAY - 100,
        MONDAY + 96,
        MONDAY + 96 + 2 * DAY,
    ]
    expected = [
        (MONDAY - 100, MONDAY + 96, 196, 2, 2, 1),
        (MONDAY + 96, times[-1], 2 * DAY, 2657, 1, 1),
    ]
    check(
        quality.feed_coverage_gaps,
        [make_report(feed_timestamp=time) for time in times],
        expected,
    )


def test_feed_field_census(check):
    nested = json.loads('{"d": [' * 9 + "1.5" + "]}" * 9)
    files = [
        make_feed_file(
            "b.json",
            {"a": [1, [2, "3"], [], {}], "A": {"x": None}, "d": [nested, True]},
        ),
        make_feed_file("a.json", {"a": 1e300}),
        make_feed_file("c.json", "[1]"),
        make_feed_file("d.JSON", {"a": 1}),
    ]
    only_in_b = [
        ("a", "string"),
        ("A.x", "null"),
        ("d", "boolean"),
        (".".join("d" * 10), "number"),
    ]
    expected = [
        ("a", "number", 3, 2, "a.json", "b.json"),
        *[(*field, 1, 1, "b.json", "b.json") for field in only_in_b],
    ]
    check(quality.feed_field_census, [], expected, feed_files=files)


def test_report_latency_daily(check):
    rows = [
        make_report(time=MONDAY - lag, feed_timestamp=MONDAY)
        for lag in (-1, 0, 600, 601, MONDAY)
    ]
    rows += [
        make_report(time=MONDAY + DAY - lag, feed_timestamp=MONDAY + DAY)
        for lag in range(1, 21)
    ]
    check(
        quality.report_latency_daily,
        rows,
        [(MON, 4, 1, 1, 0, 601, 601), (TUE, 20, 0, 0, 10, 19, 20)],
    )


def test_neighbourhood_density(check):
    rows = (
        seen("a", [0, 1])
        + seen("a", [2], (53.351, -6.259))
        + seen("b", [0], (53.351, -6.259))
    )
    rows += (
        seen(None, [0], (53.352, -6.259))
        + seen("c", [0], (1.0, 180.0))
        + seen("c", [1], (1.0, -180.0))
    )
    expected = [
        (*HERE, 2, 2, 4, 2, True),
        (53.351, -6.259, 2, 3, 4, 2, False),
        (53.352, -6.259, 0, 2, 2, 2, False),
    ]
    check(
        dashboard.neighbourhood_density,
        rows,
        expected + [(1.0, lon, 1, 1, 1, 1, True) for lon in (180.0, -180.0)],
    )


def test_fleet_density_clusters(check):
    rows = seen("lost", [0] * 9, (0.0, 0.0)) + seen(
        "a", [0] * 6 + [HOUR] * 5 + [2 * HOUR] * 3
    )
    rows += [make_report("a", None), make_report("b", None), make_report(None, None)]
    tiers = [
        (0, 6, 1, 6 / 9, "high"),
        (1, 5, 1, 5 / 9, "medium"),
        (2, 3, 1, 3 / 9, "medium"),
    ]
    check(
        dashboard.fleet_density_clusters,
        rows,
        [(*HERE, *tier) for tier in [*tiers, (None, 2, 2, 2 / 9, "low")]],
    )


def test_speed_degradation_curve(check):
    rows = (
        seen("a", [0] * 4, speed=None)
        + seen("a", [HOUR] * 4, speed=5.0)
        + seen("a", [HOUR], speed=-1.0)
    )
    rows += seen("a", [2 * HOUR] * 9, speed=10.0) + seen("a", [2 * HOUR], speed=0.0)
    expected = [(0, 4, 0, None, None), (5, 5, 4, 18.0, 0.0), (10, 10, 10, 32.4, -14.4)]
    check(dashboard.speed_degradation_curve, rows, expected)


def test_cell_slowdown_by_hour(check):
    rows = [make_report(speed=float(speed)) for speed in range(7)] + seen(
        "a", [HOUR], speed=12.0
    )
    expected = [(*HERE, 0, 6, 12.6, 21.6, 12.6 / 21.6), (*HERE, 1, 1, 43.2, 21.6, 2.0)]
    check(dashboard.cell_slowdown_by_hour, rows, expected)


def test_daily_site_stability(check):
    rows = seen("a", [0, 1, DAY]) + seen("a", [DAY - 1] + [DAY] * 4, NORTH)
    expected = [(*HERE, 2, 1, 2, 0.7375, MON, TUE), (*NORTH, 2, 1, 2, 0.825, MON, TUE)]
    check(dashboard.daily_site_stability, rows, expected)


def test_route_bottlenecks(check):
    cells = {
        (7.0, 1.0): (2, 1),
        (6.0, 1.0): (4, 2),
        (2.0, 2.0): (3, 2),
        (2.0, 1.0): (3, 2),
        (1.0, 9.0): (3, 2),
    }
    cells |= {(3.0, 1.0): (3, 3), (4.0, 1.0): (3, 4)}
    rows = [
        row
        for position, (n, speed) in cells.items()
        for row in seen("a", [0] * n, position, speed=float(speed), route_id="R")
    ]
    ranked = [
        (6.0, 1.0, 4, 7.2),
        (1.0, 9.0, 3, 7.2),
        (2.0, 1.0, 3, 7.2),
        (2.0, 2.0, 3, 7.2),
        (3.0, 1.0, 3, 10.8),
    ]
    expected = [("R", rank, *cell, 8.4) for rank, cell in enumerate(ranked, start=1)]
    check(
        dashboard.route_bottlenecks,
        rows + seen("no route", [0] * 3, speed=0.5),
        expected,
    )


def test_rank_charging_sites(check):
    rows = seen("a", [0, HOUR], (9.0, 9.0)) + seen("lost", [0, 0], (0.0, 0.0))
    positions = [
        (float(latitude), float(longitude))
        for latitude in range(1, 6)
        for longitude in range(1, 6)
    ]
    expected = [
        (rank, *position, 0.65, 1, 1)
        for rank, position in enumerate(positions[:19], start=2)
    ]
    rows += [make_report(at=position) for position in reversed(positions)]
    check(dashboard.rank_charging_sites, rows, [(1, 9.0, 9.0, 0.65, 2, 1), *expected])
