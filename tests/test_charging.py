"""Test that charging schedules are feasible on the sample data and match the brute-force optimum on small inputs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product
from statistics import quantiles

import pyarrow as pa
import pytest

from fleetsite.operators import booking
from fleetsite.operators.charging import (
    ChargingSettings,
    compute_charging_needs,
    schedule_charging,
)
from fleetsite.plans import grid
from tests.brute_force import demand_series, select
from tests.builders import HOUR, MONDAY, make_annotated_reports, make_report
from tests.compare import assert_same_rows

SETUP = ChargingSettings()
NEED_COLUMNS = [
    "vehicle_id",
    "parked_from",
    "parked_until",
    "area_lat",
    "area_lon",
    "need_kwh",
]


def run_scheduler(spark, needs, demand_by_slot, settings=SETUP):
    """Schedule (site, first slot, end slot, slots needed) tuples, with slots indexed from midnight."""
    rows = [
        (
            str(index),
            MONDAY + start * 900,
            MONDAY + end * 900,
            float(site),
            1.0,
            slots * settings.slot_kwh,
        )
        for index, (site, start, end, slots) in enumerate(needs)
    ]
    times = [MONDAY + slot * 900 for slot in range(len(demand_by_slot))]
    demand = pa.table(
        {"reading_timestamp": times, "demand_mw": list(map(float, demand_by_slot))}
    )
    needs_table = pa.table(list(zip(*rows)), names=NEED_COLUMNS)
    schedule = schedule_charging(
        spark.createDataFrame(needs_table), spark.createDataFrame(demand), settings
    )
    return assert_valid_schedule(schedule.toArrow().to_pandas(), settings)


def assert_valid_schedule(schedule, settings=SETUP):
    """Assert that the schedule is feasible and accounts for all required energy, then return its booked slots."""
    booked = schedule.dropna(subset="slot_start")
    assert (booked.slot_start >= booked.parked_from).all()
    assert (booked.slot_start + 900 <= booked.parked_until).all()
    assert booked.charger_no.between(1, booked.site_chargers).all()
    assert booked.energy_kwh.between(0, settings.slot_kwh).all()
    assert not booked.duplicated(
        ["area_lat", "area_lon", "charger_no", "slot_start"]
    ).any()
    assert not booked.duplicated(["vehicle_id", "slot_start"]).any()
    parking_sessions = schedule.groupby(["vehicle_id", "parked_from"])
    accounted_kwh = (
        parking_sessions.energy_kwh.sum() + parking_sessions.unmet_kwh.first()
    )
    assert accounted_kwh.to_numpy() == pytest.approx(
        parking_sessions.need_kwh.first().to_numpy()
    )
    return booked


def brute_force_optimum(needs, demand, chargers):
    """Return (-booked slots, total demand) for the plan that maximizes booked slots, then minimizes grid demand."""
    choices = [
        [
            slots
            for size in range(slots_needed + 1)
            for slots in combinations(range(start, end), size)
        ]
        for _, start, end, slots_needed in needs
    ]
    plans = (sum(choice, ()) for choice in product(*choices))
    feasible = (
        slots for slots in plans if max(Counter(slots).values(), default=0) <= chargers
    )
    return min((-len(slots), sum(demand[slot] for slot in slots)) for slots in feasible)


def test_sample_schedule_meets_needs_off_peak(spark, sample_dir):
    schedule = grid.plan_depot_charging(spark, sample_dir).toArrow().to_pandas()
    booked = assert_valid_schedule(schedule)
    parking_sessions = schedule.drop_duplicates(["vehicle_id", "parked_from"])
    expected = select(
        "SELECT vehicle_id, parked_from, parked_until FROM parkings",
        sample_dir,
        "parkings",
    )
    assert_same_rows(
        list(parking_sessions[NEED_COLUMNS[:3]].itertuples(index=False)), expected
    )
    assert parking_sessions.unmet_kwh.sum() <= 0.01 * parking_sessions.need_kwh.sum()
    assert (
        booked.grid_demand_mw.mean()
        < quantiles(demand_series(sample_dir).values(), n=4)[0]
    )


def test_small_sites_match_brute_force_optimum(spark):
    rng = random.Random(4)
    demand = rng.sample(range(100, 200), 6)
    needs_by_site = {site: [] for site in range(1, 40)}
    for site, needs in needs_by_site.items():
        for _ in range(rng.choice([3, 4])):
            start = rng.randrange(5)
            needs.append(
                (site, start, min(6, start + rng.randrange(1, 5)), rng.randrange(4))
            )
    booked = run_scheduler(spark, sum(needs_by_site.values(), []), demand)
    for site, needs in needs_by_site.items():
        site_slots = booked[booked.area_lat == site]
        assert (
            -len(site_slots),
            site_slots.grid_demand_mw.sum(),
        ) == brute_force_optimum(needs, demand, len(needs) - 2)


@pytest.mark.parametrize(
    "needs",
    [
        [(1, 0, 48, 1)] * 48,
        [(1, 30, 78, 1)] * 48,
        [(site, 0, 48, 1) for site in range(1, 49)],
    ],
    ids=["one depot", "over noon", "many depots"],
)
def test_equal_cost_slots_are_filled_evenly(spark, needs):
    booked = run_scheduler(spark, needs, [100] * 96)
    assert len(booked) == booked.slot_start.nunique() == 48


def test_charging_is_staggered_for_simultaneous_arrivals(spark):
    booked = run_scheduler(
        spark, [(1, 44, 100 + index, 1) for index in range(44)], [100] * 144
    )
    assert len(booked) == 44 and booked.groupby("slot_start").size().max() <= 2


def test_valley_filling_accounts_for_fleet_load(spark):
    booked = run_scheduler(
        spark, [(site, 0, 3, 1) for site in range(1, 41)], [101, 100, 103]
    )
    assert list(booked.groupby("slot_start").size()) == [15, 25]


def test_scheduler_considers_entire_parking_session(spark):
    assert len(run_scheduler(spark, [(1, 36, 60, 16)], [100] * 96)) == 16
    low_third_night_demand = [100] * 288 + [50] * 8 + [100] * 30
    assert (
        list(
            run_scheduler(
                spark, [(1, 72, 320, 8)], low_third_night_demand
            ).grid_demand_mw
        )
        == [50] * 8
    )


def test_large_depot_at_exact_capacity_meets_all_needs(spark):
    assert (
        len(run_scheduler(spark, [(1, 72, 120, 16)] * 300, range(100, 220))) == 300 * 16
    )


def test_flexible_vehicle_is_deferred_to_another_day(spark):
    booked = run_scheduler(
        spark,
        [(1, 140, 144, 4), (1, 140, 260, 4)],
        [100] * 140 + [50] * 4 + [100] * 200,
    )
    assert booked.groupby("vehicle_id").grid_demand_mw.sum().to_dict() == {
        "0": 200,
        "1": 400,
    }


def test_long_parking_sessions_are_spread_across_all_days_at_capacity(spark):
    one_charger = ChargingSettings(vehicles_per_charger=60)
    assert (
        len(
            run_scheduler(
                spark, [(1, 48, 48 + 960, 16)] * 60, range(3000, 4100), one_charger
            )
        )
        == 960
    )


def test_two_day_parking_sessions_are_rescheduled_to_free_capacity(spark):
    # One charger is enough only if the second parking session charges on its second day.
    needs = [(1, 32, 49, 16), (1, 32, 65, 16), (1, 49, 145, 16)] + [
        (1, 65, 144, 16)
    ] * 4
    assert (
        len(
            run_scheduler(
                spark, needs, range(100, 300), ChargingSettings(vehicles_per_charger=60)
            )
        )
        == 7 * 16
    )


def test_energy_above_battery_capacity_is_reported_as_unmet(spark):
    booked = run_scheduler(spark, [(1, 0, 40, 20)], [100] * 96)
    assert (len(booked), *booked[["unmet_kwh", "beyond_battery_kwh"]].iloc[0]) == (
        16,
        100,
        100,
    )


def test_charging_need_is_energy_used_since_last_parking_session(spark):
    def make_trip(start, legs):
        return [
            make_report(time=start + 60 * n, at=(53.35 + 0.009 * (n % 2), -6.26))
            for n in range(legs + 1)
        ]

    rows = [
        *make_trip(MONDAY, 2),
        *make_trip(MONDAY + 10 * HOUR, 4),
        *make_trip(MONDAY + 13 * HOUR, 2),
    ]
    needs = compute_charging_needs(
        make_annotated_reports(spark, [*rows, make_report(time=MONDAY + 30 * HOUR)]),
        SETUP,
    )
    actual = [row.need_kwh for row in needs.orderBy("parked_from").collect()]
    assert actual == pytest.approx(
        [2 * SETUP.kwh_per_km, 6 * SETUP.kwh_per_km], rel=0.01
    )


def compute_slot_loads(request_groups, chargers, prices):
    """Return the chargers in use per slot, given (end slot, first slot, slots requested, priority, vehicles) tuples."""
    loads = [0] * len(prices)
    for allocations in booking._plan_day(
        [dict(enumerate(group)) for group in request_groups], chargers, prices, 0.15
    ):
        for slot, vehicles, *_ in allocations:
            loads[slot] += int(vehicles)
    return loads


def test_large_fleet_load_is_uniform_when_prices_are_equal():
    assert (
        compute_slot_loads([(96, 0, 10, 0, 96_000)], 10**9, [4000.0] * 96)
        == [10_000] * 96
    )


@pytest.mark.parametrize("chargers", [400, 10**9])
@pytest.mark.parametrize("seed", range(4))
def test_batched_booking_matches_unbatched_slot_loads(monkeypatch, seed, chargers):
    rng = random.Random(seed)
    spans = [sorted(rng.sample(range(25), 2)) for _ in range(20)]
    request_groups = [
        (end, start, rng.randint(1, end - start), end % 3, rng.randint(1, 300))
        for start, end in spans
    ]
    prices = [rng.uniform(4000, 4050) for _ in range(24)]
    loads = compute_slot_loads(request_groups, chargers, prices)
    assert sum(loads) > booking._PORTIONS
    monkeypatch.setattr(booking, "_PORTIONS", 10**9)
    assert loads == compute_slot_loads(request_groups, chargers, prices)
