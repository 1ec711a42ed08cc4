"""Data quality checks for the feeds and the report history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from fleetsite.functions.epochs import utc_date
from fleetsite.jobs import housekeeping
from fleetsite.operators import quality
from fleetsite.plans.inputs import read_payload_table, read_report_history
from fleetsite.sinks.parquet import read_or_empty
from fleetsite.sources.tables import read_table
from fleetsite.workspace import new_folder


def trust_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily occurrences of each combination of trust penalties."""
    return quality.trust_rule_breakdown(read_report_history(spark, data_dir))


def vehicle_trust_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the vehicles with the least reliable telemetry and summarise their issues."""
    return quality.vehicle_trust_scorecard(read_report_history(spark, data_dir))


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in the raw snapshots and when each was first seen, to detect schema drift."""
    return quality.feed_field_census(read_payload_table(spark, data_dir, "feed_files"))


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with no snapshots, which cause densities to be underestimated."""
    return quality.feed_coverage_gaps(read_table(spark, data_dir, "vehicle_reports"))


def report_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily latency between a report's measurement and its publication in the feed."""
    return quality.report_latency_daily(read_report_history(spark, data_dir))


def deduplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to one row per vehicle and measurement, counting the duplicates removed."""
    return quality.deduplicate_reports(read_table(spark, data_dir, "vehicle_reports"))


def validate_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the history into clean and quarantine tables, and count reports by day and verdict."""
    output_dir = output or new_folder(spark, "validated")
    reports = read_table(spark, data_dir, "vehicle_reports")
    clean_path, quarantine_path = housekeeping.validate_reports(
        reports, f"{output_dir}/reports", mode="errorifexists"
    )
    return (
        read_or_empty(spark, clean_path, "feed_timestamp BIGINT")
        .withColumn("verdict", lit(quality.VALID))
        .union(
            read_or_empty(
                spark, quarantine_path, "feed_timestamp BIGINT, verdict STRING"
            )
        )
        .groupBy(utc_date("feed_timestamp").alias("feed_date"), "verdict")
        .agg(count("*").alias("report_count"))
    )
