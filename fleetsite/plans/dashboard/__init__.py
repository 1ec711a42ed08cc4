"""Queries for the dashboard's maps, rankings and charts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fleetsite.operators import sites, traffic
from fleetsite.operators.density import DEFAULT_SCORING, Scoring
from fleetsite.plans.inputs import FLEET_ZONE, read_report_history


def site_map(
    spark: SparkSession,
    data_dir: str,
    hours: Collection[int] | None = None,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Build the map layer of traffic, speed and viability per cell, optionally filtered to ``hours``."""
    return sites.site_map(
        read_report_history(spark, data_dir, scoring), hours, scoring.weights
    )


def rank_charging_sites(
    spark: SparkSession, data_dir: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Return the top 20 cells by mean viability."""
    return sites.rank_charging_sites(
        read_report_history(spark, data_dir, scoring), weights=scoring.weights
    )


def top_sites_by_hour(
    spark: SparkSession, data_dir: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Return the top five cells for each hour of day, for the dashboard's time slider."""
    return sites.top_sites_by_hour(
        read_report_history(spark, data_dir, scoring), weights=scoring.weights
    )


def site_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top 20 cells as the density weight varies from 10% to 90%."""
    return sites.site_weight_sensitivity(read_report_history(spark, data_dir))


def daily_site_stability(
    spark: SparkSession, data_dir: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Measure how consistently each cell ranks in the daily top 20, to identify single-day outliers."""
    return sites.daily_site_stability(
        read_report_history(spark, data_dir, scoring), weights=scoring.weights
    )


def distinct_visit_viability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score viability by distinct visits, so repeated reports from a parked vehicle do not inflate it."""
    return sites.distinct_visit_viability(read_report_history(spark, data_dir))


def fleet_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density and its tier (high, medium or low) for each cell and hour."""
    return sites.fleet_density_clusters(read_report_history(spark, data_dir))


def fleet_density_local_time(
    spark: SparkSession, data_dir: str, zone: str = FLEET_ZONE
) -> DataFrame:
    """Aggregate fleet activity by local weekday and hour, to align with timetables and tariffs."""
    return traffic.fleet_density_local_time(read_report_history(spark, data_dir), zone)


def map_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bottleneck map at four resolutions, from 11 km down to 11 m."""
    return traffic.map_zoom_levels(read_report_history(spark, data_dir))


def neighbourhood_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth traffic over neighbouring cells and flag local maxima, to find hubs that span cell boundaries."""
    return traffic.neighbourhood_density(read_report_history(spark, data_dir))


def speed_degradation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in mean speed as local density increases."""
    return traffic.speed_degradation_curve(read_report_history(spark, data_dir))


def speed_density_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between cell density and mean speed for each hour of day."""
    return traffic.speed_density_correlation(read_report_history(spark, data_dir))


def cell_slowdown_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion as the ratio of each cell's hourly moving speed to its free-flow speed."""
    return traffic.cell_slowdown_by_hour(read_report_history(spark, data_dir))


def route_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five slowest cells on each route."""
    return traffic.route_bottlenecks(read_report_history(spark, data_dir))
