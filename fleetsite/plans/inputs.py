"""Helpers for reading query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from fleetsite.operators.density import DEFAULT_SCORING, Scoring
from fleetsite.operators.grid import demand_readings, latest_demand
from fleetsite.sinks.files import write_raw_snapshots
from fleetsite.sources.tables import read_table, ensure_parallelism
from fleetsite.workspace import new_folder

# Default boundary between historical and new data, for loads and train/test splits: 2024-11-11 00:00 UTC.
CUTOFF = 1_731_283_200
# Default time zone of the fleet and its grid.
FLEET_ZONE = "Europe/Dublin"


def read_report_history(
    spark: SparkSession, data_dir: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Read all stored reports and annotate them using ``scoring``."""
    return scoring.annotate(read_table(spark, data_dir, "vehicle_reports"))


def grid_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest demand value for each reading timestamp."""
    return latest_demand(
        demand_readings(read_payload_table(spark, data_dir, "grid_polls"))
    )


def read_payload_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table of raw payloads with enough partitions to parse them on all cores."""
    return ensure_parallelism(read_table(spark, data_dir, table_name))


def restore_raw_vehicle_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> str:
    """Restore the original files from the ``feed_files`` table to a folder, and return its path."""
    output_dir = output_dir or new_folder(spark, "raw")
    write_raw_snapshots(read_payload_table(spark, data_dir, "feed_files"), output_dir)
    return output_dir


def split_by_arrival(reports: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """Split reports by ``feed_timestamp`` into historical (null or before ``cutoff``) and new."""
    is_new = col("feed_timestamp") >= cutoff
    return reports.where(~is_new | isnull("feed_timestamp")), reports.where(is_new)
