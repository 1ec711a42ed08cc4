"""Vehicle movement queries: driving, dwelling and parking between consecutive reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsite.operators import corridors, movement, stays
from fleetsite.plans.inputs import read_report_history


def derived_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive speed from consecutive positions for devices that omit it, and flag impossible jumps."""
    return movement.derived_speeds(read_report_history(spark, data_dir))


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kilometres driven per vehicle per day, as a basis for estimating energy demand."""
    return movement.vehicle_daily_distance(read_report_history(spark, data_dir))


def area_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute directed flows between map areas to identify the corridors leading to each site."""
    return movement.area_flows(read_report_history(spark, data_dir))


def trip_layovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip and its following layover, the time available for opportunity charging."""
    return movement.trip_layovers(read_report_history(spark, data_dir))


def dwell_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dwell sessions of at least five minutes within a single cell."""
    return stays.dwell_sessions(read_report_history(spark, data_dir))


def site_charging_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time per cell and the number of chargers it could utilise."""
    return stays.site_charging_capacity(dwell_sessions(spark, data_dir))


def off_duty_parking_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find depots for slow charging: cells where vehicles stop reporting for hours and then resume."""
    return stays.off_duty_parking_sites(read_report_history(spark, data_dir))


def infer_route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each route's path between termini, so chargers can be placed along the roads driven."""
    return corridors.infer_route_corridors(read_report_history(spark, data_dir))
