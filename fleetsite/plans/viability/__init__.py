"""Report scoring and the three result tables: hubs, bottlenecks and hourly fleet activity."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsite.functions.geo import CELL_COLUMNS
from fleetsite.operators import density
from fleetsite.operators.density import CELL_HOUR, DEFAULT_SCORING, Scoring
from fleetsite.operators.reports import annotate
from fleetsite.plans.feeds import flatten_feed_variant
from fleetsite.plans.inputs import (
    read_payload_table,
    restore_raw_vehicle_folder,
    read_report_history,
)
from fleetsite.sinks.jdbc import Database, configured_database, embedded_database
from fleetsite.sinks.landing import GRID, VEHICLES, LandingZone
from fleetsite.sinks.parquet import ParquetStore
from fleetsite.sources.protobuf import vehicle_feed_layout
from fleetsite.workspace import new_folder, spool


def _write_and_read_back(df: DataFrame, table: str, output: str | None) -> DataFrame:
    path = f"{output or new_folder(df.sparkSession, 'results')}/{table}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def score_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trust, density and charger viability for every report in the stored history."""
    key_columns = ["feed_timestamp", "entity_id", "vehicle_id", "vehicle_timestamp"]
    scored_reports = density.score_reports(read_report_history(spark, data_dir))
    return scored_reports.select(*key_columns, "speed_kmh", *density.SCORE_COLUMNS)
