"""Tests that models beat simple baselines on held-out data without data leakage."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from fleetsite.models import forecasts, profiles, trackers
from fleetsite.models.nested_means import HierarchicalMeans
from fleetsite.plans import learning
from fleetsite.plans.inputs import CUTOFF, grid_demand
from tests.brute_force import demand_series, select
from tests.builders import (
    DAY,
    HOUR,
    MONDAY,
    make_annotated_reports,
    make_report,
    write_tables,
)
from tests.compare import as_tuples, assert_same_rows

WEEK = 7 * DAY
USABLE_REPORTS_FILTER = "located AND timed"
PAST = f"vehicle_timestamp < {CUTOFF}"
FUTURE = f"vehicle_timestamp >= {CUTOFF}"


def held_out(result, data_dir, source, target, condition):
    """Check the counts and actuals of a (cell, hour, count, actual, predicted) table against SQL.

    Return the count, actual and predicted arrays, followed by the target's training mean.
    """
    rows = as_tuples(result)
    sql = f"SELECT cluster_lat, cluster_lon, hour_of_day, count(*), avg({target}) FROM {source}"
    expected = select(
        f"{sql} WHERE {condition} AND {FUTURE} GROUP BY ALL", data_dir, source
    )
    assert_same_rows([row[:5] for row in rows], expected)
    train_sql = f"SELECT avg({target}) FROM {source} WHERE {condition} AND {PAST}"
    ((train_mean,),) = select(train_sql, data_dir, source)
    return *np.array(rows)[:, 3:].T, train_mean


def test_hierarchical_means_shrink_towards_parents_after_save_and_load(spark, tmp_path):
    train_data = pa.table(
        {
            "town": ["a", "a", None, None],
            "street": [1, None, 1, 1],
            "y": [10.0, 20.0, 2.0, 4.0],
        }
    )
    HierarchicalMeans.fit(
        spark.createDataFrame(train_data), col("y"), [["town"], ["street"]], 2
    ).save(str(tmp_path))
    test_df = spark.createDataFrame(
        pa.table({"town": ["a", "a", None, "new"], "street": [None, 7, 1, 1]})
    )
    expected = [("a", None, 44 / 3), ("a", 7, 12.0), (None, 1, 4.5), ("new", 1, 9.0)]
    assert_same_rows(
        HierarchicalMeans.load(spark, str(tmp_path)).predict(test_df, "y"), expected
    )


def test_viability_model_beats_baseline(spark, sample_dir):
    result = learning.learn_viability(spark, sample_dir)
    label = "ev_viability_prob"
    weights, actual, predicted, baseline = held_out(
        result, sample_dir, "scored_history", label, USABLE_REPORTS_FILTER
    )
    assert 0 <= predicted.min() and predicted.max() <= 1
    assert (
        math.sqrt(
            weights @ (predicted - actual) ** 2 / (weights @ (baseline - actual) ** 2)
        )
        < 0.2
    )


def test_cell_speed_model_beats_baseline(spark, sample_dir):
    result = learning.learn_cell_speed(spark, sample_dir)
    moving_filter = f"{USABLE_REPORTS_FILTER} AND finite_kmh > 0"
    weights, actual, predicted, baseline = held_out(
        result, sample_dir, "history", "speed_kmh", moving_filter
    )
    assert predicted.min() >= 0
    assert weights @ abs(predicted - actual) < 0.9 * weights @ abs(baseline - actual)


def test_stop_status_model_beats_baseline(spark, sample_dir):
    rows = as_tuples(learning.learn_stop_status(spark, sample_dir))
    stopped = "current_status = 'STOPPED_AT'"
    sql = f"SELECT vehicle_id, vehicle_timestamp, latitude, longitude, {stopped} FROM history WHERE {USABLE_REPORTS_FILTER}"
    unseen_rows = select(f"{sql} AND ({FUTURE} OR current_status IS NULL)", sample_dir)
    assert_same_rows([row[:5] for row in rows], unseen_rows)
    assert all(0 <= row[5] <= 1 for row in rows)

    ((base_rate,),) = select(
        f"SELECT avg(({stopped})::INT) FROM history WHERE {USABLE_REPORTS_FILTER} AND {PAST}",
        sample_dir,
    )
    actual, predicted = np.array([row[4:] for row in rows if row[4] is not None]).T
    assert np.mean((predicted - actual) ** 2) < 0.4 * np.mean((base_rate - actual) ** 2)


def test_grid_forecast_beats_baseline_without_leakage(spark, sample_dir):
    series = demand_series(sample_dir)
    rows = sorted(as_tuples(learning.forecast_grid_demand(spark, sample_dir)))
    forecast_times = range(CUTOFF, CUTOFF + 604_800, 900)
    assert [row[:2] for row in rows] == [
        (time, series.get(time)) for time in forecast_times
    ]
    baseline = np.mean([value for time, value in series.items() if time < CUTOFF])
    actual, forecast = np.array([row[1:] for row in rows if row[1] is not None]).T
    assert abs(forecast - actual).mean() < 0.25 * abs(baseline - actual).mean()

    train_df = grid_demand(spark, sample_dir).where(col("reading_timestamp") < CUTOFF)
    train_only_forecast = forecasts.forecast_grid_demand(
        train_df, CUTOFF, "Europe/Dublin"
    )
    assert_same_rows(
        train_only_forecast, [(time, None, value) for time, _, value in rows]
    )


def test_grid_forecast_uses_history_before_long_outage(spark):
    times = [
        *range(CUTOFF - 8 * WEEK, CUTOFF - 5 * WEEK, 900),
        *range(CUTOFF - HOUR, CUTOFF + WEEK, 900),
    ]
    values = [4000 + 900 * math.sin(time / DAY * math.tau) for time in times]
    demand = spark.createDataFrame(
        pa.table({"reading_timestamp": times, "demand_mw": values})
    )
    _, actual, forecast = np.array(
        as_tuples(forecasts.forecast_grid_demand(demand, CUTOFF, "UTC"))
    ).T
    assert abs(forecast - actual).mean() < 0.25 * abs(4000 - actual).mean()


def test_activity_forecast_uses_older_history(spark):
    recurring_reports = [
        make_report(time=CUTOFF - week * WEEK) for week in range(1, 9)
    ] * 10
    rows = (
        recurring_reports + [make_report(time=CUTOFF - 6 * WEEK, at=(54.0, -7.0))] * 10
    )
    forecast = forecasts.forecast_area_activity(
        make_annotated_reports(spark, rows), CUTOFF
    )
    weekly_totals = dict(forecast.groupBy("area_lat").sum("forecast_reports").collect())
    assert weekly_totals[53.35] == pytest.approx(10, rel=0.05)
    assert 0 < weekly_totals[54.0] < 2


def test_detects_faulty_tracker_with_few_daily_reports(spark):
    positions = [(None, None)] + [(53.35, -6.26)] * 39
    rows = [
        make_report(str(vehicle), MONDAY + 60 * n, position, 0.0)
        for vehicle, position in enumerate(positions)
        for n in range(19)
    ]
    flagged = trackers.detect_faulty_trackers(
        make_annotated_reports(spark, rows)
    ).where("is_faulty")
    assert_same_rows(
        flagged.select("vehicle_id", "main_symptom"), [("0", "no_position")]
    )


def test_activity_forecast_is_competitive_with_baseline(spark, sample_dir):
    sql = f"""
        SELECT area_lat, area_lon, clock::INT,
               count(*) FILTER (hour_of_day = clock AND vehicle_timestamp - {CUTOFF} BETWEEN 0 AND 604799),
               count(*) FILTER (hour_of_day = clock AND {CUTOFF} - vehicle_timestamp BETWEEN 1 AND 1814400)
        FROM history, range(24) hours(clock)
        WHERE {USABLE_REPORTS_FILTER} AND vehicle_id IS NOT NULL
        GROUP BY ALL HAVING bool_or({PAST})
    """
    rows = as_tuples(learning.forecast_area_activity(spark, sample_dir))
    assert_same_rows([row[:5] for row in rows], select(sql, sample_dir))
    actual, past_counts, forecast = np.array(rows)[:, 3:].T
    assert forecast.min() >= 0
    assert np.linalg.norm(forecast - actual) <= 1.02 * np.linalg.norm(
        past_counts / 3 - actual
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [
        (learning.learn_cell_speed, "actual_kmh"),
        (learning.learn_stop_status, "is_stopped"),
    ],
)
def test_held_out_labels_do_not_leak(spark, awkward_dir, tmp_path, query, label):
    rows = pq.read_table(f"{awkward_dir}/vehicle_reports.parquet").to_pylist()
    for row in rows:
        if (row["vehicle_timestamp"] or 0) >= CUTOFF:
            row["current_status"] = "STOPPED_AT"
            if (row["speed_mps"] or 0) > 1:
                row["speed_mps"] *= 2
    perturbed_result = query(spark, write_tables(tmp_path, vehicle_reports=rows))
    assert_same_rows(
        perturbed_result.drop(label), query(spark, awkward_dir).drop(label)
    )


def test_profile_clusters_are_compact(spark, sample_dir):
    sql = f"SELECT cluster_lat, cluster_lon, list(hour_of_day) FROM history WHERE {USABLE_REPORTS_FILTER} GROUP BY ALL"
    eligible_cells = select(f"{sql} HAVING count(*) >= 24", sample_dir)
    hourly_counts = {
        row[:2]: np.bincount(row[2], minlength=24) for row in eligible_cells
    }
    rows = as_tuples(learning.cluster_cell_profiles(spark, sample_dir))
    assert {row[:2]: row[2:4] for row in rows} == {
        cell: (n.sum(), n.argmax()) for cell, n in hourly_counts.items()
    }

    shares = np.array([hourly_counts[row[:2]] / row[2] for row in rows])
    groups = np.array([row[4] for row in rows])
    assert set(groups) == {0, 1, 2, 3}
    centroids = [shares[groups == group].mean(axis=0) for group in range(4)]
    squared_distances = np.array(
        [((shares - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert np.mean(squared_distances.argmin(axis=0) == groups) >= 0.95
    assert (
        squared_distances[groups, range(len(rows))].sum()
        <= 0.9 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


def test_identical_profiles_share_a_cluster(spark):
    hour_by_latitude = {1.0: 3, 2.0: 3, 3.0: 15}
    rows = [
        make_report(time=MONDAY + hour * HOUR, at=(latitude, 1.0))
        for latitude, hour in hour_by_latitude.items()
    ] * 24
    cells = profiles.cluster_cell_profiles(
        make_annotated_reports(spark, rows)
    ).collect()
    groups = {cell.cluster_lat: cell.profile_group for cell in cells}
    assert groups[1.0] == groups[2.0] != groups[3.0]


def test_detects_and_classifies_injected_tracker_faults(spark):
    rng = random.Random(2)
    # Each synthetic fault affects two out of every five reports.
    faults = {
        "no_position": lambda row: {"latitude": None},
        "wrong_clock": lambda row: {"feed_timestamp": row["feed_timestamp"] - HOUR},
        "stale_report": lambda row: {
            "vehicle_timestamp": row["vehicle_timestamp"] // 300 * 300 + 120
        },
        "impossible_speed": lambda row: {"speed_mps": 70.8},
        "position_jump": lambda row: {"longitude": rng.uniform(-9, -7)},
        "frozen_position": lambda row: {
            "latitude": 53 + row["vehicle_timestamp"] % 86_400 // 300 * 0.025
        },
        "dead_speedometer": lambda row: {"speed_mps": 0.0},
    }
    rows = [make_report("briefly seen", at=(None, None))]
    for vehicle in [*faults, *map(str, range(30))]:
        for minute in range(100):
            row = make_report(
                vehicle, MONDAY + 60 * minute, (53 + minute * 0.005, -6.26), 9.0
            )
            if vehicle in faults and minute % 5 < 2:
                row |= faults[vehicle](row)
            elif rng.random() < 0.02:
                row |= faults[rng.choice(["no_position", "impossible_speed"])](row)
            rows.append(row)
    flagged = trackers.detect_faulty_trackers(
        make_annotated_reports(spark, rows)
    ).where("is_faulty")
    assert_same_rows(
        flagged.select("vehicle_id", "main_symptom"),
        [(fault, fault) for fault in faults],
    )
