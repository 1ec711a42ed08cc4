"""Charging network planning queries: hub detection, site selection and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsite.models import centres
from fleetsite.operators import hubs, network, siting
from fleetsite.operators.movement import area_flows
from fleetsite.operators.sites import best_site_positions
from fleetsite.plans.inputs import read_report_history


def merge_adjacent_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-traffic cells into hubs, such as an entire depot or station."""
    return hubs.merge_adjacent_hubs(read_report_history(spark, data_dir))


def cluster_standing_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stationary positions to outline stopping areas, independent of cell boundaries."""
    return hubs.cluster_standing_positions(read_report_history(spark, data_dir))


def select_sites_max_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten sites to maximise combined traffic coverage within 500 m, without double counting."""
    return siting.select_sites_max_coverage(read_report_history(spark, data_dir))


def select_spaced_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the full site ranking so that all remaining sites are more than 500 m apart."""
    return siting.select_spaced_sites(read_report_history(spark, data_dir))


def place_charging_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place twenty centres at unconstrained locations to minimise distance to stationary vehicles."""
    return centres.place_charging_centres(read_report_history(spark, data_dir))


def site_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise traffic, vehicles and routes within 1 km of each top site, plus the uncovered remainder."""
    reports = read_report_history(spark, data_dir)
    return siting.site_catchment(reports, best_site_positions(reports))


def range_between_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the battery range each vehicle would need if only the top sites had chargers."""
    reports = read_report_history(spark, data_dir)
    return siting.range_between_sites(reports, best_site_positions(reports))


def area_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's centrality in the fleet movement graph."""
    return network.area_flow_rank(area_flows(read_report_history(spark, data_dir)))


def network_distance_to_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's distance to a top site along driven paths, and identify unreachable areas."""
    reports = read_report_history(spark, data_dir)
    return network.network_distance_to_sites(
        area_flows(reports), best_site_positions(reports)
    )
