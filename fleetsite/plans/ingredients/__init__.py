"""Diagnostic queries for the individual components of the viability score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull

from fleetsite.functions import epochs
from fleetsite.functions.geo import CELL_COLUMNS
from fleetsite.functions.numeric import round_half_away
from fleetsite.operators import density
from fleetsite.operators.density import CELL_HOUR
from fleetsite.plans.inputs import FLEET_ZONE, read_report_history


def _count_reports(reports: DataFrame, *keys: Column | str) -> DataFrame:
    return reports.groupBy(*keys).agg(count("*").alias("report_count"))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's timestamp, measurement time range and count of reports with no valid time."""
    measured_at = epochs.epoch_to_timestamp("vehicle_timestamp")
    return (
        read_report_history(spark, data_dir)
        .groupBy(epochs.epoch_to_timestamp("feed_timestamp").alias("feed_datetime"))
        .agg(
            F.min(measured_at).alias("first_measured"),
            F.max(measured_at).alias("last_measured"),
            count_if(isnull(measured_at)).alias("untimed_reports"),
        )
    )


def speed_kmh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per speed value. Sentinel values appear as spikes."""
    return _count_reports(read_report_history(spark, data_dir), "speed_kmh")


def hour_of_day(
    spark: SparkSession, data_dir: str, zone: str = FLEET_ZONE
) -> DataFrame:
    """Count reports by UTC hour and local hour, to show how many the choice of time zone affects."""
    local_hour = epochs.hour_of_day("vehicle_timestamp", zone).alias("local_hour")
    return _count_reports(
        read_report_history(spark, data_dir), "hour_of_day", local_hour
    )


def geo_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per map cell, flagging cells derived from zero, missing or invalid coordinates."""
    is_located = col("is_located").eqNullSafe(True).alias("is_located")
    return _count_reports(
        read_report_history(spark, data_dir), *CELL_COLUMNS, is_located
    )


def trust_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per trust score."""
    rounded_score = round_half_away("trust_score", 6).alias("trust_score")
    return _count_reports(read_report_history(spark, data_dir), rounded_score)


def cell_hour_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all reports and those that contribute to density, per cell and hour of day."""
    return density.cell_hour_totals(read_report_history(spark, data_dir)).select(
        *density.DENSITY_TOTALS
    )


def global_max_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell-hours at maximum density. It normalises all scores, so an invalid cell here deflates them."""
    densities = density.cell_hour_density(read_report_history(spark, data_dir)).frame
    return densities.where("density = max_density").select(*CELL_HOUR, "max_density")


def normalized_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density of each cell and hour as a fraction of the global maximum."""
    densities = density.cell_hour_density(read_report_history(spark, data_dir)).frame
    return densities.select(*CELL_HOUR, "normalized_density")


def ev_viability_prob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minimum, mean and maximum viability per route, to prioritise routes for electrification."""
    return (
        density.score_reports(read_report_history(spark, data_dir))
        .groupBy("route_id")
        .agg(
            count("*").alias("report_count"),
            F.min("ev_viability_prob").alias("min_viability"),
            avg("ev_viability_prob").alias("mean_viability"),
            F.max("ev_viability_prob").alias("max_viability"),
        )
    )
