"""Low-cost approximate aggregations and samples with known error bounds, for very long histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsite.operators import sketches
from fleetsite.plans.inputs import read_report_history
from fleetsite.sinks.parquet import read_or_empty, replace_partitions
from fleetsite.workspace import new_folder


def approx_vehicles_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct vehicles and trips per cell."""
    return sketches.approx_vehicles_per_cell(read_report_history(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed quantiles per route and hour of day."""
    return sketches.approx_speed_quantiles(read_report_history(spark, data_dir))


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which cells account for at least 0.5% of all traffic."""
    return sketches.approx_busiest_cells(read_report_history(spark, data_dir))


def approx_weekly_area_fleet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per area and day, then estimate trailing-week fleet size from the sketches alone."""
    path = f"{output or new_folder(spark, 'sketches')}/daily_areas"
    daily_sketches = sketches.daily_area_sketches(read_report_history(spark, data_dir))
    replace_partitions(daily_sketches, path, by="report_date")
    return sketches.trailing_week_fleet(
        read_or_empty(spark, path, daily_sketches.schema)
    )


def sample_map_points(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample up to 20 weighted reports per area for plotting, keeping low-traffic areas visible."""
    return sketches.sample_map_points(read_report_history(spark, data_dir), seed=seed)
