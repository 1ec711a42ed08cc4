"""Queries that archive, publish and update datasets. Each returns a summary of the stored data."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from fleetsite.functions.geo import CELL_COLUMNS
from fleetsite.jobs import housekeeping, incremental
from fleetsite.plans.inputs import (
    CUTOFF,
    read_payload_table,
    read_report_history,
    split_by_arrival,
)
from fleetsite.sinks.files import publish_dataset, write_raw_snapshots
from fleetsite.sinks.jdbc import Database, configured_database, embedded_database
from fleetsite.sinks.parquet import read_or_empty, write_partitioned_parquet
from fleetsite.sources.tables import read_table
from fleetsite.workspace import new_folder

log = logging.getLogger(__name__)


def archive_reports_by_start_date(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: int = CUTOFF
) -> DataFrame:
    """Overwrite the archive with historical reports, partitioned by service day, then append new ones."""
    archive_path = f"{output or new_folder(spark, 'archive')}/reports"
    reports = read_table(spark, data_dir, "vehicle_reports")
    history, new_reports = split_by_arrival(reports, cutoff)
    write_partitioned_parquet(history, archive_path, "overwrite")
    write_partitioned_parquet(new_reports, archive_path)
    return (
        read_or_empty(spark, archive_path, reports.schema)
        .groupBy("start_date")
        .agg(
            count("*").alias("report_count"),
            count_distinct("vehicle_id").alias("distinct_vehicles"),
            F.min("vehicle_timestamp").alias("first_timestamp"),
            F.max("vehicle_timestamp").alias("last_timestamp"),
        )
    )


def publish_report_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    publish_count: int = 2,
) -> DataFrame:
    """Archive the reports and publish them under ``vehicles`` repeatedly to simulate job retries."""
    archive_path = new_folder(spark, "archive")
    output_dir = output or new_folder(spark, "processed")
    reports = read_table(spark, data_dir, "vehicle_reports")
    write_partitioned_parquet(reports, archive_path)
    for _ in range(publish_count):
        log.info(
            "Published %d files to %s",
            publish_dataset(spark, archive_path, output_dir),
            output_dir,
        )
    return (
        read_or_empty(spark, f"{output_dir}/vehicles", reports.schema)
        .groupBy("start_date")
        .agg(
            count("*").alias("report_count"),
            count("vehicle_id").alias("vehicle_count"),
            count_distinct("_metadata.file_path").alias("file_count"),
        )
    )


def append_to_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table: str = "vehicle_reports",
    cutoff: int = CUTOFF,
) -> DataFrame:
    """Append all reports to a database table, append the new ones again, and aggregate by route.

    Appends do not deduplicate, so the redelivered reports are counted twice.
    """
    database = database or configured_database(spark) or embedded_database(spark)
    reports = read_table(spark, data_dir, "vehicle_reports")
    for batch in (reports, split_by_arrival(reports, cutoff)[1]):
        database.write(batch, table, "append")
    return (
        database.read(spark, table, split_like=reports.select("vehicle_timestamp"))
        .groupBy("route_id")
        .agg(
            count("*").alias("row_count"),
            count("speed_mps").alias("speed_count"),
            count_distinct("vehicle_id").alias("distinct_vehicles"),
            coalesce(F.sum(length("vehicle_label")), lit(0)).alias("label_chars"),
            F.max("vehicle_timestamp").alias("last_timestamp"),
        )
    )


def merge_new_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_dates: Sequence[str] = ("2024-11-01", "2024-11-11"),
) -> DataFrame:
    """Build cell-hour totals incrementally from the files that have landed since the previous run.

    Runs once for each of ``run_dates``, once after the last file lands, and once with no new files.
    """
    output_dir = output or new_folder(spark, "merge")
    files = read_payload_table(spark, data_dir, "feed_files")
    arrival_date = col("modified_at").cast("date")
    batch_index = size(
        F.filter(
            lit(list(run_dates)).cast("array<date>"),
            lambda run_date: run_date <= arrival_date,
        )
    )
    for run_index in range(len(run_dates) + 1):
        write_raw_snapshots(files.where(batch_index == run_index), f"{output_dir}/raw")
        incremental.merge_new_snapshots(spark, f"{output_dir}/raw", output_dir)
    incremental.merge_new_snapshots(spark, f"{output_dir}/raw", output_dir)
    return incremental.read_snapshot_totals(spark, output_dir)


def upsert_latest_positions(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: int = CUTOFF
) -> DataFrame:
    """Upsert each vehicle's latest position from out-of-order batches, one of them delivered twice."""
    path = output or new_folder(spark, "positions")
    history, new_reports = split_by_arrival(
        read_report_history(spark, data_dir), cutoff
    )
    for batch in (new_reports, history, new_reports):
        incremental.upsert_latest_positions(batch, path)
    return incremental.read_latest_positions(spark, path)


def backfill_late_reports(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: int = CUTOFF
) -> DataFrame:
    """Build daily cell totals from historical reports, then backfill the days affected by new ones."""
    output_dir = output or new_folder(spark, "daily")
    history, new_reports = split_by_arrival(
        read_report_history(spark, data_dir), cutoff
    )
    incremental.backfill_daily_totals(history, output_dir, "history")
    incremental.backfill_daily_totals(new_reports, output_dir, "backfill")
    is_rewritten = col("last_load") == "backfill"
    return incremental.read_daily_totals(spark, output_dir).select(
        "report_date",
        *CELL_COLUMNS,
        "report_count",
        "distinct_vehicles",
        when(is_rewritten, col("added_count")).otherwise(0).alias("added_count"),
        is_rewritten.alias("day_rewritten"),
    )


def compact_raw_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the raw vehicle files into a daily archive and return file statistics per day."""
    archive_path = f"{output or new_folder(spark, 'archive')}/snapshots"
    files = read_table(spark, data_dir, "feed_files")
    housekeeping.compact_raw_snapshots(files, archive_path, mode="errorifexists")
    return (
        housekeeping.read_archived_snapshots(spark, archive_path)
        # Count distinct hashes to avoid sorting or shuffling the full payloads.
        .withColumns({"digest": sha2("body", 256), "size": octet_length("body")})
        .groupBy("capture_date")
        .agg(
            count("*").alias("file_count"),
            count_distinct("digest").alias("distinct_bodies"),
            F.sum("size").alias("body_bytes"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
    )
