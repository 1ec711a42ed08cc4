"""Tests for hubs, site selection and the movement network against brute-force reference implementations."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, floor

from fleetsite.models.centres import place_charging_centres
from fleetsite.operators import hubs, network, siting
from fleetsite.operators.components import connected_components
from fleetsite.operators.movement import area_flows
from fleetsite.operators.sites import best_site_positions
from fleetsite.plans import siting as queries
from fleetsite.plans.inputs import read_report_history
from tests import brute_force
from tests.brute_force import cell_counts, select
from tests.builders import MONDAY, make_annotated_reports, make_report
from tests.compare import as_tuples, assert_same_rows


def get_stationary_point_counts(data_dir):
    rounded_coords = ", ".join(
        f"round({c}::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE"
        for c in ("latitude", "longitude")
    )
    sql = f"SELECT {rounded_coords}, count(*) FROM history WHERE located AND speed_kmh = 0 GROUP BY ALL"
    return {(lat, lon): count for lat, lon, count in select(sql, data_dir)}


def get_site_ranking(data_dir):
    sql = """
        SELECT cluster_lat, cluster_lon, mean_viability, report_count FROM site_map
        ORDER BY round(mean_viability, 6) DESC, report_count DESC, cluster_lat, cluster_lon
    """
    return select(sql, data_dir, "site_map")


def compute_shortest_paths(data_dir):
    area_coords = ", ".join(
        f"round({c}::DECIMAL(9, 3), 2)::DOUBLE" for c in ("cluster_lat", "cluster_lon")
    )
    sql = f"SELECT {area_coords} FROM rank_charging_sites ORDER BY site_rank"
    sites = select(sql, data_dir, "rank_charging_sites")
    return brute_force.distances_to_sites(
        select("FROM area_flows", data_dir, "area_flows"), sites
    )


def test_hubs(spark, data_dir):
    assert_same_rows(
        queries.merge_adjacent_hubs(spark, data_dir),
        brute_force.hubs(cell_counts(data_dir)),
    )


def test_stationary_clusters(spark, data_dir):
    expected = brute_force.dbscan(get_stationary_point_counts(data_dir), 25, 20)
    assert_same_rows(queries.cluster_standing_positions(spark, data_dir), expected)


def test_max_coverage(spark, data_dir):
    expected = brute_force.max_coverage(cell_counts(data_dir))
    assert_same_rows(queries.select_sites_max_coverage(spark, data_dir), expected)


def test_spaced_sites(spark, data_dir):
    expected = brute_force.spaced_sites(get_site_ranking(data_dir))
    assert_same_rows(queries.select_spaced_sites(spark, data_dir), expected)


def test_flow_rank(spark, data_dir):
    expected = brute_force.flow_rank(select("FROM area_flows", data_dir, "area_flows"))
    assert_same_rows(queries.area_flow_rank(spark, data_dir), expected)


def test_network_distance(spark, data_dir):
    assert_same_rows(
        queries.network_distance_to_sites(spark, data_dir),
        compute_shortest_paths(data_dir),
    )


def test_centre_cost_does_not_exceed_farthest_first(spark, data_dir):
    counts = cell_counts(data_dir, "speed_kmh = 0")
    rows = as_tuples(queries.place_charging_centres(spark, data_dir))
    centres = sorted({row[3:5] for row in rows})
    assert {row[:2]: row[2] for row in rows} == counts
    assert len(centres) <= 20
    min_distances = brute_force.pairwise_distances(
        [row[:2] for row in rows], centres
    ).min(axis=1)
    assert [row[5] for row in rows] == pytest.approx(min_distances, abs=1e-6)
    assert sum(row[2] * row[5] ** 2 for row in rows) <= brute_force.farthest_first_cost(
        counts
    )


def test_centre_cost_does_not_exceed_farthest_first_with_poor_initialisation(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("fleetsite.models.centres.SUMMARY_SIZE", 30)
    monkeypatch.setattr(
        "fleetsite.models.centres._best_start", lambda points, *_: points[:1]
    )
    cost = sum(
        row[2] * row[5] ** 2
        for row in as_tuples(queries.place_charging_centres(spark, sample_dir))
    )
    assert cost <= brute_force.farthest_first_cost(
        cell_counts(sample_dir, "speed_kmh = 0")
    )


def test_centre_of_cluster_spanning_antimeridian(spark):
    rows = [
        make_report(at=(10.0, longitude), speed=0.0) for longitude in (179.99, -179.99)
    ]
    distances = [
        row.distance_m
        for row in place_charging_centres(
            make_annotated_reports(spark, rows), 1
        ).collect()
    ]
    assert distances == pytest.approx([1095, 1095], abs=1)


def test_hubs_and_clusters_are_independent_of_tile_size(spark, sample_dir):
    reports_df = read_report_history(spark, sample_dir)
    hubs_df = hubs.merge_adjacent_hubs(reports_df, tile_side=2)
    assert_same_rows(hubs_df, brute_force.hubs(cell_counts(sample_dir)))
    clusters_df = hubs.cluster_standing_positions(
        reports_df, min_reports=5, tile_side=2
    )
    assert_same_rows(
        clusters_df, brute_force.dbscan(get_stationary_point_counts(sample_dir), 25, 5)
    )


def test_spaced_sites_are_independent_of_tile_size(spark, sample_dir):
    sites_df = siting.select_spaced_sites(
        read_report_history(spark, sample_dir), tile_m=1000
    )
    assert_same_rows(sites_df, brute_force.spaced_sites(get_site_ranking(sample_dir)))


def test_network_distance_is_independent_of_tile_size(spark, sample_dir):
    reports_df = read_report_history(spark, sample_dir)
    actual_df = network.network_distance_to_sites(
        area_flows(reports_df), best_site_positions(reports_df), tile_side=2
    )
    assert_same_rows(actual_df, compute_shortest_paths(sample_dir))


def test_flow_rank_redistributes_dangling_node_rank_across_multiple_pools(spark):
    rng = random.Random(1)
    edges = {(rng.randrange(1, 12), rng.randrange(1, 30)) for _ in range(60)}
    flows = [
        (53.0, src / 100, 53.0, dst / 100, rng.randrange(1, 9))
        for src, dst in edges
        if src != dst
    ]
    table = pa.table(
        list(zip(*flows)),
        names=["from_lat", "from_lon", "to_lat", "to_lon", "leg_count"],
    )
    ranks_df = network.area_flow_rank(spark.createDataFrame(table), areas_per_pool=5)
    assert_same_rows(ranks_df, brute_force.flow_rank(flows))


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_of_long_chains_across_many_tiles(spark, shuffled):
    points = list(range(400))
    if shuffled:
        random.Random(5).shuffle(points)
    chains = [points[:300], points[300:]]
    pairs = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*pairs)), names=["point", "other"])
    )
    expected = [(point, min(chain)) for chain in chains for point in chain]
    assert_same_rows(connected_components(edges_df, floor(col("point") / 3)), expected)


def test_max_coverage_is_independent_of_top_candidate_count(spark, awkward_dir):
    sites_df = siting.select_sites_max_coverage(
        read_report_history(spark, awkward_dir), leaders=2
    )
    assert_same_rows(sites_df, brute_force.max_coverage(cell_counts(awkward_dir)))


def test_max_coverage_stops_at_full_coverage(spark):
    rows = [make_report(at=(53.35 + step * 0.004, -6.26)) for step in range(3)]
    assert_same_rows(
        siting.select_sites_max_coverage(make_annotated_reports(spark, rows)),
        [(1, 53.354, -6.26, 3, 1.0)],
    )


def test_catchment_breaks_rounded_distance_ties_by_site_rank(spark):
    sites = [(53.352, -6.26), (53.35, -6.26)]
    # The first report is 111.3 m from site 1 and 111.1 m from site 2, a tie in whole metres.
    # The other two are 1000.3 m and 1000.8 m from site 1.
    rows = [
        make_report(at=(latitude, -6.26)) for latitude in (53.350999, 53.360996, 53.361)
    ]
    assert_same_rows(
        siting.site_catchment(make_annotated_reports(spark, rows), sites),
        [(1, 53.352, -6.26, 2, 1, 0, 555.5), (0, None, None, 1, 1, 0, 1001.0)],
    )


def test_range_accumulates_across_days_without_site_visit(spark):
    lat_offsets_by_day = {0: [0, 5], 1: [5, 10], 3: [10, 5, 0, 5]}
    rows = [
        make_report(
            time=MONDAY + day * 86_400 + 60 * i, at=(53.35 + offset / 1000, -6.26)
        )
        for day, offsets in lat_offsets_by_day.items()
        for i, offset in enumerate(offsets)
    ]
    (actual,) = siting.range_between_sites(
        make_annotated_reports(spark, rows), [(53.35, -6.26)]
    ).collect()
    assert actual[1:] == pytest.approx((2, 5 * 0.555975, 4 * 0.555975), rel=1e-5)
