"""Jobs that quarantine invalid input and compact small files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    unix_seconds,
    when,
)

from fleetsite.functions.documents import json_kind
from fleetsite.functions.epochs import epoch_day
from fleetsite.functions.names import VEHICLE_PREFIX, parse_capture_time
from fleetsite.operators.quality import VALID, verdict
from fleetsite.operators.reports import annotate
from fleetsite.sinks.parquet import read_or_empty, write_partitioned_parquet
from fleetsite.sources.polls import (
    ACCEPTED,
    UNDECODABLE,
    check_grid_polls,
    check_vehicle_polls,
    is_accepted,
)
from fleetsite.sources.protobuf import MessageLayout
from fleetsite.sources.tables import SCHEMAS

_INPUTS_SCHEMA = "source STRING, item STRING, outcome STRING, content BINARY"


def quarantine_snapshots(
    files_df: DataFrame,
    feed_polls_df: DataFrame,
    grid_polls_df: DataFrame,
    layout: MessageLayout,
    base_dir: str,
    mode: str = "append",
) -> None:
    """Partition snapshot files and polls into accepted and rejected, preserving their raw bytes.

    A single write produces both partitions, so each input is decoded only once.
    """
    file_outcome = when(json_kind("body") == "object", ACCEPTED).otherwise(UNDECODABLE)
    snapshots_df = files_df.where(col("file_name").endswith(".json")).withColumn(
        "outcome", file_outcome
    )
    sources = [
        ("feed_files", snapshots_df, "file_name", "body"),
        (
            "feed_polls",
            check_vehicle_polls(feed_polls_df, layout),
            "poll_id",
            "payload",
        ),
        ("grid_polls", check_grid_polls(grid_polls_df), "poll_id", "body"),
    ]
    input_dfs = [
        checked_df.select(
            lit(source).alias("source"),
            col(id_col).cast("string").alias("item"),
            "outcome",
            col(content_col).cast("binary").alias("content"),
            when(is_accepted(), "accepted").otherwise("rejected").alias("status"),
        )
        for source, checked_df, id_col, content_col in sources
    ]
    reduce(DataFrame.union, input_dfs).write.mode(mode).partitionBy("status").parquet(
        f"{base_dir}/inputs"
    )


def read_accepted_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the inputs accepted by ``quarantine_snapshots``."""
    return read_or_empty(
        spark, f"{base_dir}/inputs/status=accepted", _INPUTS_SCHEMA
    ).drop("outcome")


def read_rejected_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the inputs rejected by ``quarantine_snapshots``, each with its ``reason``."""
    rejected_df = read_or_empty(
        spark, f"{base_dir}/inputs/status=rejected", _INPUTS_SCHEMA
    )
    return rejected_df.withColumnRenamed("outcome", "reason")


def validate_reports(
    raw_reports_df: DataFrame, base_dir: str, mode: str = "append"
) -> tuple[str, str]:
    """Write valid reports to a clean table, and quarantine the rest with their ``verdict``.

    Both are written in a single pass. Returns their paths, which are subdirectories of ``base_dir``.
    """
    checked_df = annotate(raw_reports_df).select(
        *raw_reports_df.columns, verdict().alias("verdict")
    )
    status = when(col("verdict") == VALID, "clean").otherwise("quarantined")
    checked_df.withColumn("status", status).write.mode(mode).partitionBy(
        "status", "verdict"
    ).parquet(base_dir)
    return f"{base_dir}/status=clean/verdict={VALID}", f"{base_dir}/status=quarantined"


def compact_raw_snapshots(
    files_df: DataFrame, archive_path: str, mode: str = "append"
) -> None:
    """Compact files, regardless of content, into a few large Parquet files per ``capture_date``.

    The date comes from the snapshot file name, falling back to the modification time. The source is
    not modified, and ``write_raw_snapshots`` restores any subset of ``read_archived_snapshots`` exactly.
    """
    day_from_name = epoch_day(
        unix_seconds(parse_capture_time(VEHICLE_PREFIX, "file_name"))
    ).cast("int")
    capture_date = coalesce(
        date_from_unix_date(day_from_name), col("modified_at").cast("date")
    )
    write_partitioned_parquet(
        files_df.withColumn("capture_date", capture_date),
        archive_path,
        mode,
        "capture_date",
    )


def read_archived_snapshots(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the files archived by ``compact_raw_snapshots``."""
    return read_or_empty(
        spark, archive_path, f"{SCHEMAS['feed_files']}, capture_date DATE"
    )
