"""Tests for the three result tables against hand-calculated scores."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import col

from fleetsite.functions.scores import TRUST_RULES, TrustRule
from fleetsite.operators import density, sites
from fleetsite.operators.reports import annotate, flatten_vehicle_positions
from fleetsite.sources.snapshots import parse_snapshots
from tests.builders import (
    HOUR,
    MONDAY,
    make_annotated_reports,
    frame,
    make_report,
    snapshot,
    make_feed_file,
)
from tests.compare import assert_same_rows

EIGHT_AM = MONDAY + 8 * HOUR
REPORTS = [
    make_report("v1", EIGHT_AM, (53.3498, -6.2603), 10.0, entity_id="clean"),
    make_report(
        "v2",
        EIGHT_AM + 60,
        (53.3501, -6.2598),
        5.0,
        entity_id="no bearing",
        bearing=None,
    ),
    make_report(
        "v1",
        EIGHT_AM + 120,
        (53.3499, -6.2601),
        0.0,
        entity_id="valid zeros",
        bearing=0.0,
    ),
    make_report(None, EIGHT_AM + 180, (53.3502, -6.2604), None, entity_id="no vehicle"),
    make_report("v3", EIGHT_AM + HOUR, (53.3498, -6.2603), -1.0, entity_id="reversing"),
    make_report("v4", EIGHT_AM, (0.0, 0.0), None, entity_id="all faults", bearing=None),
    make_report(
        "v5", EIGHT_AM, (None, None), None, entity_id="no position", bearing=None
    ),
    make_report("v6", None, (51.8985, -8.0025), 12.5, entity_id="on a tie"),
    {"entity_id": "bare"},
]


def make_flattened_reports(spark, copies=1):
    files = [
        make_feed_file(f"{copy}.json", snapshot(*REPORTS)) for copy in range(copies)
    ]
    return flatten_vehicle_positions(parse_snapshots(frame(spark, "feed_files", files)))


@pytest.mark.parametrize("copies", [1, 2])
def test_hub_scores_are_correct_with_and_without_duplicates(spark, copies):
    hubs = density.ev_viability_hubs(make_flattened_reports(spark, copies))
    density_term = 0.7 / 3
    expected = [
        ("clean", 36.0, 1.0, 8, 53.35, -6.26, 3 * copies, 1.0, 1.0),
        ("no bearing", 18.0, 0.9, 8, 53.35, -6.26, 3 * copies, 1.0, 0.97),
        ("valid zeros", 0.0, 1.0, 8, 53.35, -6.26, 3 * copies, 1.0, 1.0),
        ("no vehicle", None, 0.8, 8, 53.35, -6.26, 3 * copies, 1.0, 0.94),
        ("reversing", -3.6, 0.8, 9, 53.35, -6.26, copies, 1 / 3, density_term + 0.24),
        ("all faults", None, 0.4, 8, 0.0, 0.0, copies, 1 / 3, density_term + 0.12),
        ("no position", None, 0.7, 8, None, None, copies, 1 / 3, density_term + 0.21),
        (
            "on a tie",
            45.0,
            1.0,
            None,
            51.899,
            -8.003,
            copies,
            1 / 3,
            density_term + 0.3,
        ),
        ("bare", None, 0.7, None, None, None, 0, 0.0, 0.21),
    ]
    assert_same_rows(
        hubs.select("entity_id", "speed_kmh", *density.SCORE_COLUMNS), expected * copies
    )


def test_inferred_schema_produces_same_reports(spark, tmp_path):
    (tmp_path / "snapshot.json").write_text(json.dumps(snapshot(*REPORTS), indent=2))
    inferred = spark.read.json(str(tmp_path), multiLine=True)
    assert_same_rows(flatten_vehicle_positions(inferred), make_flattened_reports(spark))


def test_bottlenecks_and_hourly_activity(spark):
    totals = density.cell_hour_totals(annotate(make_flattened_reports(spark)))
    expected_cells = [
        (53.35, -6.26, 12.6, 4),
        (51.899, -8.003, 45.0, 1),
        (0.0, 0.0, None, 1),
        (None, None, None, 1),
    ]
    assert_same_rows(density.traffic_bottlenecks(totals), expected_cells)
    assert_same_rows(density.fleet_density_hourly(totals), [(8, 5), (9, 1), (None, 1)])


def test_mean_speed_rounds_half_away_from_zero(spark):
    rows = [
        make_report(at=(sign * 1.0, 1.0), speed=sign * kmh / 3.6)
        for sign in (1, -1)
        for kmh in (1.0, 1.01)
    ]
    cells = density.traffic_bottlenecks(
        density.cell_hour_totals(make_annotated_reports(spark, rows))
    )
    assert_same_rows(cells, [(1.0, 1.0, 1.01, 2), (-1.0, 1.0, -1.01, 2)])


def test_score_uses_only_trust_when_vehicle_ids_are_missing(spark):
    scored = density.score_reports(make_annotated_reports(spark, [make_report(None)]))
    assert_same_rows(
        scored.select("density", "normalized_density", "ev_viability_prob"),
        [(0, 0.0, 0.3)],
    )


def test_cell_precision_time_zone_and_trust_rules_are_configurable(spark):
    rules = [*TRUST_RULES, TrustRule("speeding", "speed_kmh > 100", 0.5)]
    raw_df = frame(spark, "vehicle_reports", [make_report(speed=30.0)])
    reports = annotate(raw_df, places=1, zone="Asia/Tokyo", rules=rules)
    assert_same_rows(
        reports.select("trust_score", *density.CELL_HOUR), [(0.5, 53.4, -6.3, 9)]
    )


def test_site_map_filters_hours_after_scoring(spark):
    nine_am_sites = sites.site_map(annotate(make_flattened_reports(spark)), hours=[9])
    score = 0.7 / 3 + 0.24
    assert_same_rows(nine_am_sites, [(53.35, -6.26, 1, 1, -3.6, 1, score, score)])


def test_new_reports_are_scored_against_historical_densities(spark):
    history = density.cell_hour_density(annotate(make_flattened_reports(spark)))
    new_reports = make_annotated_reports(
        spark,
        [
            make_report("known", EIGHT_AM),
            make_report("elsewhere", EIGHT_AM, (54.0, -7.0)),
        ],
    )
    scored = density.score_reports(new_reports, history).select(
        "vehicle_id", "density", col("ev_viability_prob")
    )
    assert_same_rows(scored, [("known", 3, 1.0), ("elsewhere", 0, 0.3)])
