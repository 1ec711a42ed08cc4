"""Queries that combine fleet activity with power grid demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from fleetsite.functions.epochs import DAY_S
from fleetsite.jobs import incremental
from fleetsite.operators import batteries, charging, grid
from fleetsite.plans.inputs import (
    CUTOFF,
    grid_demand,
    read_payload_table,
    read_report_history,
)
from fleetsite.sinks.versioned import LoadId
from fleetsite.sources.tables import read_table
from fleetsite.workspace import new_folder


def grid_demand_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    paths: grid.ReadingPaths = grid.ReadingPaths(),
    cutoff: int = CUTOFF,
) -> DataFrame:
    """Upsert overlapping, revised responses into one demand series: recent polls first, then the backlog."""
    output_dir = output or new_folder(spark, "demand")
    polls = read_payload_table(spark, data_dir, "grid_polls")
    is_recent = unix_date(col("captured_at").cast("date")) >= cutoff // DAY_S
    incremental.upsert_demand_series(
        polls.where(is_recent), output_dir, LoadId("recent"), paths
    )
    incremental.upsert_demand_series(
        polls.where(~is_recent), output_dir, LoadId("backlog"), paths
    )
    return incremental.read_demand_series(spark, output_dir)


def grid_fleet_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly fleet activity with grid demand to find low-demand hours when vehicles are stationary."""
    return grid.grid_fleet_hourly_profile(
        read_report_history(spark, data_dir), grid_demand(spark, data_dir)
    )


def site_grid_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise grid demand while vehicles are stationary in each cell."""
    return grid.site_grid_exposure(
        read_report_history(spark, data_dir), grid_demand(spark, data_dir)
    )


def offpeak_charging_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the two hours of lowest demand within each off-duty parking event."""
    return grid.offpeak_charging_windows(
        read_report_history(spark, data_dir), grid_demand(spark, data_dir)
    )


def plan_depot_charging(
    spark: SparkSession,
    data_dir: str,
    settings: charging.ChargingSettings = charging.ChargingSettings(),
) -> DataFrame:
    """Assign vehicles to chargers and time slots to recharge the energy used when grid demand is lowest."""
    charging_needs = charging.compute_charging_needs(
        read_report_history(spark, data_dir), settings
    )
    return charging.schedule_charging(
        charging_needs, grid_demand(spark, data_dir), settings
    )


def locate_charging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where current duties would deplete batteries with the installed chargers, and the energy shortfall."""
    equipment_tables = [
        read_table(spark, data_dir, name)
        for name in ("depot_chargers", "vehicle_specs")
    ]
    return batteries.locate_charging_gaps(
        read_report_history(spark, data_dir), *equipment_tables
    )
