"""Test the battery simulation against a sequential reference implementation and a hand-computed case."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import groupby, pairwise

import pyarrow.parquet as pq
import pytest

from fleetsite.operators import batteries
from fleetsite.operators.joins import BROADCAST_ROWS_SETTING
from fleetsite.plans import grid
from fleetsite.workspace import spool
from tests.brute_force import pairwise_distances, select
from tests.builders import HOUR, MONDAY, with_serial_ids, make_report, write_tables
from tests.compare import assert_same_rows


def simulate_batteries(data_dir):
    def read_rows(name):
        return [
            tuple(row.values())
            for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        ]

    chargers = [
        row[1:] for row in read_rows("depot_chargers") if all(row[1:]) and row[3] > 0
    ]
    specs = {
        row[1]: row[2:] for row in sorted(read_rows("vehicle_specs")) if all(row[2:])
    }
    sql = """
        SELECT DISTINCT ON (1, 2) vehicle_id, vehicle_timestamp, latitude, longitude, cluster_lat, cluster_lon
        FROM history WHERE located AND timed AND vehicle_id IS NOT NULL ORDER BY ALL
    """
    gaps = defaultdict(list)
    for vehicle, reports in groupby(
        select(sql, data_dir), key=lambda report: report[0]
    ):
        if vehicle not in specs:
            continue
        capacity_kwh, kwh_per_km = specs[vehicle]
        charge = capacity_kwh
        for prev, curr in pairwise(reports):
            seconds = curr[1] - prev[1]
            metres = pairwise_distances([prev[2:4]], [curr[2:4]]).item()
            nearby = (
                pairwise_distances(
                    [prev[2:4], curr[2:4]], [charger[:2] for charger in chargers]
                ).max(axis=0)
                <= 200
            )
            if nearby.any():
                power = max(
                    charger[2]
                    for charger, in_range in zip(chargers, nearby)
                    if in_range
                )
                charge = min(capacity_kwh, charge + power * seconds / HOUR)
            elif seconds <= 300 and metres / seconds * 3.6 <= 130:
                if (shortfall_kwh := metres / 1000 * kwh_per_km - charge) > 1e-6:
                    gaps[curr[4:]].append((shortfall_kwh, vehicle, charge > 0))
                charge = max(0, -shortfall_kwh)
    columns = {cell: list(zip(*legs)) for cell, legs in gaps.items()}
    return [
        (*cell, sum(kwh), len(set(vehicles)), sum(depleted))
        for cell, (kwh, vehicles, depleted) in columns.items()
    ]


def test_charging_gaps_match_reference_simulation(spark, data_dir):
    expected = simulate_batteries(data_dir)
    assert expected
    assert_same_rows(grid.locate_charging_gaps(spark, data_dir), expected)


def test_charge_carries_over_midnight_and_is_capped_at_capacity(spark, tmp_path):
    # Stops are 0.009 degrees (1.0008 km) apart. The charger is at stop 0.
    visits = [
        (-120, 0),
        (-60, 1),
        (0, 2),
        (60, 3),
        (HOUR, 0),
        (9 * HOUR, 0),
        (9 * HOUR + 60, 1),
        (9 * HOUR + 120, 2),
    ]
    input_dir = write_tables(
        tmp_path,
        vehicle_reports=[
            make_report("bus", MONDAY + time, (53 + 0.009 * stop, -6.0))
            for time, stop in visits
        ],
        depot_chargers=with_serial_ids("depot_chargers", (53.0, -6.0, 50.0)),
        vehicle_specs=with_serial_ids(
            "vehicle_specs", ("bus", 9.0, 1.0), ("bus", 1.5, 1.0), ("bus", 0.0, 1.0)
        ),
    )
    stop_2_gap, stop_3_gap = sorted(
        grid.locate_charging_gaps(spark, input_dir).collect()
    )
    assert stop_2_gap == pytest.approx((53.018, -6.0, 1.003, 1, 2), abs=1e-3)
    assert stop_3_gap == pytest.approx((53.027, -6.0, 1.001, 1, 0), abs=1e-3)


@pytest.fixture
def crowded_depot(tmp_path):
    """Three buses that roam over midnight in and around a depot with hundreds of chargers."""
    rng = random.Random(1)

    def random_position(spread):
        return 53 + rng.uniform(-spread, spread), -6 + rng.uniform(-spread, spread)

    chargers = [
        (*random_position(0.001), rng.choice([3.7, 7.4, 11.0])) for _ in range(300)
    ]
    return write_tables(
        tmp_path,
        vehicle_reports=[
            make_report(bus, MONDAY + 60 * n, random_position(0.004))
            for bus in "abc"
            for n in range(-100, 100)
        ],
        depot_chargers=with_serial_ids("depot_chargers", *chargers),
        vehicle_specs=with_serial_ids(
            "vehicle_specs", ("a", 0.5, 1.0), ("b", 2.0, 0.4), ("c", 9.0, 1.0)
        ),
    )


@pytest.fixture
def stored(monkeypatch):
    """Capture the intermediate DataFrames that the simulation materializes with ``spool``."""
    spooled_dfs = []
    monkeypatch.setattr(
        batteries, "spool", lambda df: spooled_dfs.append(df) or spool(df)
    )
    return spooled_dfs


@pytest.mark.parametrize("broadcast_rows", [2, 50_000])
def test_charger_lookup_runs_once_and_spools_one_row_per_vehicle_day(
    spark, crowded_depot, stored, capsys, broadcast_rows
):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, broadcast_rows)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(
        grid.locate_charging_gaps(session, crowded_depot),
        simulate_batteries(crowded_depot),
    )
    (vehicle_days_df,) = stored
    vehicle_days_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("aggregate(") == 1
    assert "collect_list" not in plan
    assert vehicle_days_df.count() == 6


def test_vehicle_day_can_span_arrow_batches(spark, crowded_depot):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    assert_same_rows(
        grid.locate_charging_gaps(session, crowded_depot),
        simulate_batteries(crowded_depot),
    )
