"""Streaming ingestion of the vehicle and grid feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from fleetsite.functions.names import GRID_PREFIX, parse_capture_time
from fleetsite.operators.density import score_reports
from fleetsite.operators.reports import (
    annotate,
    decode_feed_protobuf,
    flatten_vehicle_positions,
)
from fleetsite.sinks.landing import GRID, VEHICLES, LandingZone
from fleetsite.sinks.parquet import read_or_empty
from fleetsite.sinks.versioned import LoadId, VersionedTable
from fleetsite.sources.files import (
    FILES_PER_BATCH,
    backfill_missed_files,
    read_file_stream,
)
from fleetsite.sources.polls import check_grid_polls, check_vehicle_polls, is_accepted
from fleetsite.sources.protobuf import MessageLayout
from fleetsite.sources.snapshots import parse_snapshots
from fleetsite.streaming.control import for_each_batch, repeat_while_active, start
from fleetsite.workspace import Staged

_POSITIONS_SCHEMA = (
    "file_name STRING, feed_timestamp BIGINT, entity_id STRING, trip_id STRING, route_id STRING, "
    "start_time_raw STRING, start_date STRING, latitude DOUBLE, longitude DOUBLE, bearing DOUBLE, "
    "vehicle_id STRING, vehicle_label STRING, current_status STRING, vehicle_timestamp BIGINT, "
    "vehicle_datetime TIMESTAMP, feed_datetime TIMESTAMP, speed_kmh DOUBLE"
)
_GRID_SCHEMA = (
    "poll_id BIGINT, snapshot STRING, captured_timestamp BIGINT, json_kind STRING, raw STRING, "
    "outcome STRING"
)
_SCORES_SCHEMA = (
    "poll_id BIGINT, entity_no INT, vehicle_id STRING, trust_score DOUBLE, hour_of_day INT, "
    "cluster_lat DOUBLE, cluster_lon DOUBLE, density BIGINT, normalized_density DOUBLE, "
    "ev_viability_prob DOUBLE"
)


def stream_landing(
    checked_polls: DataFrame,
    zone: LandingZone,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write one feed's polls to the landing zone as snapshots and log each poll's outcome."""
    return for_each_batch(
        checked_polls, lambda batch_df, _: zone.land(batch_df), folder, interval
    )


def stream_both_feeds(
    feed_polls: DataFrame,
    grid_polls: DataFrame,
    layout: MessageLayout,
    lake_root: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Ingest both feeds under ``lake_root``, using a separate query per feed to isolate failures."""
    polls_by_feed = {
        VEHICLES: check_vehicle_polls(feed_polls, layout),
        GRID: check_grid_polls(grid_polls),
    }
    return [
        stream_landing(
            polls_df,
            LandingZone.under(lake_root, feed),
            f"{lake_root}/streams/{feed}",
            interval,
        )
        for feed, polls_df in polls_by_feed.items()
    ]


def stream_vehicle_positions(
    spark: SparkSession,
    raw_folder: str,
    folder: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    sweep_s: float = 60,
) -> StreamingQuery:
    """Append the reports from each file in ``raw_folder`` exactly once and record malformed files.

    If ``interval`` is set, files missed by Spark's file listing are backfilled every ``sweep_s`` seconds.
    """
    backfill_path = f"{folder}/overlooked"
    files_df = read_file_stream(spark, raw_folder, backfill_path, files_per_batch)
    # A null placeholder entity yields one row per malformed file, so both outputs come from one pass.
    entities = when(col("well_formed"), col("entity")).otherwise(array(lit(None)))
    snapshots_df = parse_snapshots(files_df).withColumn("entity", entities)
    positions_df = flatten_vehicle_positions(
        snapshots_df, carry=["file_name", "well_formed"]
    )
    query = _start_append_stream(
        _with_status(positions_df, col("well_formed")).drop("well_formed"),
        folder,
        interval,
    )
    if interval:
        repeat_while_active(
            query,
            lambda: backfill_missed_files(spark, raw_folder, backfill_path),
            sweep_s,
        )
    return query


def read_vehicle_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reports written by ``stream_vehicle_positions``."""
    return _read_by_status(spark, folder, _POSITIONS_SCHEMA, "accepted")


def read_skipped_vehicle_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the names of the malformed files skipped by ``stream_vehicle_positions``."""
    return _read_by_status(spark, folder, "file_name STRING", "skipped")


def stream_grid_demand(
    grid_polls: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each raw grid response exactly once, partitioned by accepted or skipped status."""
    responses_df = _with_status(check_grid_polls(grid_polls), is_accepted()).select(
        "poll_id",
        col("file_name").alias("snapshot"),
        unix_seconds(parse_capture_time(GRID_PREFIX, "file_name")).alias(
            "captured_timestamp"
        ),
        "json_kind",
        col("body").alias("raw"),
        "outcome",
        "status",
    )
    return _start_append_stream(responses_df, folder, interval)


def read_grid_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents accepted by ``stream_grid_demand``."""
    return _read_by_status(spark, folder, _GRID_SCHEMA, "accepted").drop("outcome")


def read_skipped_grid_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses skipped by ``stream_grid_demand``, each with its ``outcome``."""
    return _read_by_status(spark, folder, _GRID_SCHEMA, "skipped").drop("json_kind")


def stream_scores(
    feed_polls: DataFrame,
    layout: MessageLayout,
    history: Staged,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score incoming reports against ``history``, a static ``cell_hour_density`` table."""
    table = VersionedTable(feed_polls.sparkSession, f"{folder}/scores", _SCORES_SCHEMA)

    # Score per micro-batch so that a join with a very large history can detect the batch's hot keys.
    def score_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        table.add(
            score_reports(annotate(decode_feed_protobuf(batch_df, layout)), history),
            load_id,
        )

    return for_each_batch(feed_polls, score_batch, folder, interval)


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scored reports written by ``stream_scores``."""
    return VersionedTable(spark, f"{folder}/scores", _SCORES_SCHEMA).read()


def _with_status(df: DataFrame, is_valid: Column) -> DataFrame:
    return df.withColumn("status", when(is_valid, "accepted").otherwise("skipped"))


def _start_append_stream(
    df: DataFrame, folder: str, interval: str | None
) -> StreamingQuery:
    writer = df.writeStream.format("parquet").partitionBy("status")
    return start(writer.option("path", f"{folder}/rows"), folder, interval)


def _read_by_status(
    spark: SparkSession, folder: str, schema: str, status: str
) -> DataFrame:
    df = read_or_empty(spark, f"{folder}/rows", f"{schema}, status STRING")
    return df.where(col("status") == status).drop("status")
