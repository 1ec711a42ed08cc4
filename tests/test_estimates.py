"""Test that sketches and samples stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from fleetsite.operators import sketches
from fleetsite.operators.reports import annotate
from fleetsite.plans import estimates
from fleetsite.plans.inputs import read_report_history
from tests.brute_force import cell_counts, select
from tests.builders import MONDAY, make_annotated_reports, make_report
from tests.compare import as_tuples, assert_same_rows


def generate_reports(spark, rows, **columns):
    """Generate ``rows`` synthetic reports, with columns defined by SQL expressions over ``id``."""
    defaults = {
        "latitude": "53.35D",
        "longitude": "-6.26D",
        "bearing": "1D",
        "speed_mps": "1D",
    }
    defaults |= {
        "vehicle_id": "'bus'",
        "vehicle_timestamp": f"{MONDAY}L",
        "feed_timestamp": f"{MONDAY}L",
    }
    expressions = [f"{sql} AS {name}" for name, sql in (defaults | columns).items()]
    return annotate(spark.range(rows).selectExpr(*expressions))


def assert_close_counts(actual, expected):
    """Assert that rows match on all but the last column, which must be within the documented error bounds."""
    assert_same_rows([row[:-1] for row in actual], [row[:-1] for row in expected])
    pairs = [
        (actual_row[-1], expected_row[-1])
        for actual_row, expected_row in zip(sorted(actual), sorted(expected))
    ]
    assert all(
        abs(estimate - exact) <= max(3, 0.15 * exact) * (exact > 0)
        for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(2, 0.05 * exact) for estimate, exact in pairs
    ) >= 0.99 * len(pairs)


def test_vehicles_and_trips_per_cell(spark, data_dir):
    sql = """
        SELECT cluster_lat, cluster_lon, count(*), count(DISTINCT vehicle_id),
               count(DISTINCT (trip_id, start_date)) FILTER (trip_id || start_date IS NOT NULL)
        FROM history WHERE located GROUP BY ALL
    """
    actual = as_tuples(estimates.approx_vehicles_per_cell(spark, data_dir))
    expected = select(sql, data_dir)
    for column in (3, 4):
        assert_close_counts(
            *([(*row[:3], row[column]) for row in rows] for rows in (actual, expected))
        )


def test_large_distinct_counts(spark):
    trip_columns = {"trip_id": "STRING(id % 50000)", "start_date": "''"}
    reports = generate_reports(spark, 200_000, vehicle_id="STRING(id)", **trip_columns)
    (cell,) = sketches.approx_vehicles_per_cell(reports).collect()
    assert (cell.approx_vehicles, cell.approx_trips) == pytest.approx(
        (200_000, 50_000), rel=0.04
    )


def test_weekly_fleet(spark, data_dir):
    sql = """
        SELECT DISTINCT area_lat, area_lon, report_date,
               count(*) OVER week, count(DISTINCT vehicle_id) OVER week
        FROM history WHERE located AND timed AND vehicle_id IS NOT NULL
        WINDOW week AS (PARTITION BY area_lat, area_lon ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING)
    """
    assert_close_counts(
        as_tuples(estimates.approx_weekly_area_fleet(spark, data_dir)),
        select(sql, data_dir),
    )


def test_speed_quantiles(spark, data_dir):
    sql = """
        SELECT route_id, hour_of_day, list(speed_kmh ORDER BY speed_kmh)
        FROM history WHERE timed AND finite_kmh >= 0 GROUP BY ALL
    """
    groups = {row[:2]: row[2] for row in select(sql, data_dir)}
    actual = as_tuples(estimates.approx_speed_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(speeds) for key, speeds in groups.items()
    }
    for route, hour, count, *values in actual:
        for quantile, value in zip((0.15, 0.5, 0.85), values):
            min_rank = max(1, math.floor((quantile - 0.01) * count))
            max_rank = math.ceil((quantile + 0.01) * count)
            assert value in groups[route, hour][min_rank - 1 : max_rank]


def assert_heavy_hitters(actual, counts):
    total = sum(counts.values())
    estimated_counts = {row[:2]: row[2] for row in actual}
    assert {row[3] for row in actual} == {total}
    assert {
        cell for cell, count in counts.items() if count >= 0.005 * total
    } <= estimated_counts.keys()
    for cell, estimate in estimated_counts.items():
        assert counts[cell] >= 0.004 * total
        assert 0 <= counts[cell] - estimate <= 0.001 * total


def test_busiest_cells(spark, data_dir):
    actual = as_tuples(estimates.approx_busiest_cells(spark, data_dir))
    assert_heavy_hitters(actual, cell_counts(data_dir, "vehicle_id IS NOT NULL"))


def test_busiest_cells_when_cardinality_exceeds_sketch_capacity(spark):
    latitude = "CASE WHEN id % 200 = 0 THEN 1D WHEN id % 251 = 0 THEN 2D ELSE 3D + id % 80000 / 1000D END"
    reports = generate_reports(spark, 400_000, latitude=latitude)
    counts = {
        row[:2]: row[2]
        for row in as_tuples(reports.groupBy("cluster_lat", "cluster_lon").count())
    }
    assert_heavy_hitters(as_tuples(sketches.approx_busiest_cells(reports)), counts)


def test_sample_is_subset_of_input_and_weights_sum_to_area_counts(spark, data_dir):
    columns = "area_lat, area_lon, vehicle_id, vehicle_timestamp, latitude, longitude"
    candidates = select(f"SELECT {columns} FROM history WHERE located", data_dir)
    area_counts = Counter(row[:2] for row in candidates)
    sample = as_tuples(estimates.sample_map_points(spark, data_dir))
    assert not Counter(row[:6] for row in sample) - Counter(candidates)
    assert Counter(row[:2] for row in sample) == {
        area: min(count, 20) for area, count in area_counts.items()
    }
    assert all(
        row[6] == area_counts[row[:2]] / min(area_counts[row[:2]], 20) for row in sample
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, sample_dir):
    reports = read_report_history(spark, sample_dir)
    baseline = sketches.sample_map_points(reports).toArrow()
    assert_same_rows(sketches.sample_map_points(reports.repartition(7)), baseline)
    assert set(as_tuples(sketches.sample_map_points(reports, seed=1))) != set(
        as_tuples(baseline)
    )


def test_duplicate_reports_are_sampled_as_separate_rows(spark):
    areas = [(50 + index / 100, -6.26) for index in range(100)]
    rows = [make_report("copied", at=area) for area in areas] * 30
    rows += [
        make_report("single", MONDAY + offset, area)
        for area in areas
        for offset in range(70)
    ]
    sample_counts = Counter(
        row.vehicle_id
        for row in sketches.sample_map_points(
            make_annotated_reports(spark, rows)
        ).collect()
    )
    # The expected count is 600, with a standard deviation of 18.
    assert sample_counts["copied"] == pytest.approx(600, abs=75)
