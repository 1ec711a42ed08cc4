"""Incrementally maintained tables for positions, congestion alerts and vehicle sessions.

Without a watermark, their state would grow unbounded in Spark's state store. The stored table serves
as the state instead: each micro-batch reads only the affected time ranges and writes only changed rows.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from fleetsite.functions.epochs import QUARTER_HOUR_S
from fleetsite.functions.geo import AREA_COLUMNS
from fleetsite.functions.numeric import floor_to
from fleetsite.functions.speed import (
    is_moving,
    is_standing,
    mean_speed,
    merged_speed_totals,
    speed_totals,
)
from fleetsite.operators.reports import filter_located_and_timed, filter_tracked
from fleetsite.sinks.versioned import LoadId, VersionedTable
from fleetsite.streaming.control import for_each_batch
from fleetsite.workspace import materialize, stage

_WINDOW = "area_lat DOUBLE, area_lon DOUBLE, window_start BIGINT"
_WINDOW_KEY = (*AREA_COLUMNS, "window_start")
_WINDOW_TOTALS_SCHEMA = (
    f"{_WINDOW}, speed_count BIGINT, speed_hundredths DOUBLE, min_speed_kmh DOUBLE"
)
_ALERTS_SCHEMA = (
    f"{_WINDOW}, report_count BIGINT, mean_speed_kmh DOUBLE, min_speed_kmh DOUBLE"
)
_SESSION_METRICS = (
    "start_timestamp",
    "end_timestamp",
    "report_count",
    "standing_reports",
)
_POSITIONS_SCHEMA = (
    "vehicle_id STRING, vehicle_timestamp BIGINT, latitude DOUBLE, longitude DOUBLE"
)

_MAX_RANGES = 32


def _collect_quarter_hours(*time_cols: str) -> Column:
    """Return an aggregate that collects the quarter-hour buckets of the given epoch columns."""
    return flatten(
        array(
            *[collect_set(floor_to(time_col, QUARTER_HOUR_S)) for time_col in time_cols]
        )
    )


def _overlap_predicate(
    start_col: str, end_col: str, quarter_hours: Collection[int], margin_s: int = 0
) -> Column:
    """Build a pushdown filter for time spans within ``margin_s`` of the given quarter-hours.

    The filter may also match other spans. Quarter-hours are split at their widest gaps into at most
    ``_MAX_RANGES`` ranges, so a single late report adds only one range.
    """
    buckets = sorted(quarter_hours)
    gaps = [gap for gap in pairwise(buckets) if gap[1] - gap[0] > QUARTER_HOUR_S]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [
        *buckets[:1],
        *(bound for gap in widest_gaps for bound in gap),
        *buckets[-1:],
    ]
    range_predicates = [
        (col(end_col) >= first - margin_s)
        & (col(start_col) < last + QUARTER_HOUR_S + margin_s)
        for first, last in zip(bounds[::2], bounds[1::2])
    ]
    return reduce(or_, range_predicates, lit(False))


def stream_distinct_positions(
    reports: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated vehicle positions, regardless of how late or how often they arrive."""
    table = _positions_table(reports.sparkSession, folder)
    time_col = "vehicle_timestamp"

    def append_new_positions(batch_df: DataFrame, load_id: LoadId) -> None:
        staged = stage(batch_df.distinct(), quarters=_collect_quarter_hours(time_col))
        existing_df = table.read().where(
            _overlap_predicate(time_col, time_col, staged.metrics["quarters"])
        )
        table.add(
            staged.frame.join(existing_df, batch_df.columns, "left_anti"), load_id
        )

    return for_each_batch(
        filter_tracked(reports).select(*table.schema.names),
        append_new_positions,
        folder,
        interval,
    )


def stored_distinct_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the positions written by ``stream_distinct_positions``."""
    return _positions_table(spark, folder).read()


def _positions_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/positions", _POSITIONS_SCHEMA, order="vehicle_timestamp"
    )


def stream_congestion_alerts(
    reports: DataFrame,
    folder: str,
    interval: str | None = None,
    window_s: int = QUARTER_HOUR_S,
    slide_s: int = 300,
    min_reports: int = 3,
    crawl_kmh: int = 12,
) -> StreamingQuery:
    """Maintain alerts for areas and sliding windows where moving vehicles average below ``crawl_kmh``.

    Totals for all windows are stored alongside the alerts, so a late report can raise or clear an alert.
    """
    spark = reports.sparkSession
    slot = col("slot")
    start_col = "window_start"
    totals_table = VersionedTable(
        spark, f"{folder}/windows", _WINDOW_TOTALS_SCHEMA, _WINDOW_KEY, start_col
    )
    alerts_table = _alerts_table(spark, folder)
    speed_count = col("speed_count")
    is_congested = (speed_count >= min_reports) & (
        col("speed_hundredths") < speed_count * crawl_kmh * 100
    )

    def update_alerts(batch_df: DataFrame, load_id: LoadId) -> None:
        staged = stage(
            batch_df.groupBy(*AREA_COLUMNS, slot)
            .agg(
                *speed_totals(),
                F.min("speed_kmh").alias("min_speed_kmh"),
                lit(True).alias("is_new"),
            )
            .withColumn(
                start_col,
                explode(sequence(slot - window_s + slide_s, slot, lit(slide_s))),
            ),
            quarters=_collect_quarter_hours(start_col),
        )
        existing_df = totals_table.read().where(
            _overlap_predicate(start_col, start_col, staged.metrics["quarters"])
        )
        totals_df = materialize(
            staged.frame.unionByName(
                existing_df.withColumn("crawled", is_congested),
                allowMissingColumns=True,
            )
            .groupBy(*_WINDOW_KEY)
            .agg(
                *merged_speed_totals(),
                F.min("min_speed_kmh").alias("min_speed_kmh"),
                *[bool_or(flag).alias(flag) for flag in ("is_new", "crawled")],
            )
            .where("is_new")
        )
        alerts_df = totals_df.where(is_congested | col("crawled"))
        # Write the totals last so that a retried batch reads them unchanged.
        alerts_table.add(
            alerts_df.withColumns(
                {"report_count": speed_count, "mean_speed_kmh": mean_speed()}
            ),
            load_id,
            ~is_congested,
        )
        totals_table.add(totals_df, load_id)

    moving_df = (
        filter_located_and_timed(reports)
        .where(is_moving())
        .select(
            *AREA_COLUMNS,
            floor_to("vehicle_timestamp", slide_s).alias("slot"),
            "speed_kmh",
        )
    )
    return for_each_batch(moving_df, update_alerts, folder, interval)


def stored_congestion_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current alerts written by ``stream_congestion_alerts``."""
    return _alerts_table(spark, folder).read()


def _alerts_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/alerts", _ALERTS_SCHEMA, _WINDOW_KEY, "window_start"
    )


def stream_vehicle_sessions(
    reports: DataFrame,
    folder: str,
    interval: str | None = None,
    gap_s: int = QUARTER_HOUR_S,
) -> StreamingQuery:
    """Sessionize each vehicle's reports, ending a session after more than ``gap_s`` without a report.

    Each batch recomputes the sessions it could affect, so a late report can extend one or merge two.
    """
    table = _sessions_table(reports.sparkSession, folder)
    event_time = col("vehicle_timestamp")
    boundary_cols = _SESSION_METRICS[:2]

    def update_sessions(batch_df: DataFrame, load_id: LoadId) -> None:
        # Pre-aggregation is safe: reports in the same gap_s bucket always belong to the same session.
        staged = stage(
            batch_df.groupBy("vehicle_id", floor_to(event_time, gap_s).alias("slot"))
            .agg(
                F.min(event_time).alias("start_timestamp"),
                F.max(event_time).alias("end_timestamp"),
                count("*").alias("report_count"),
                count_if(is_standing()).alias("standing_reports"),
            )
            .drop("slot"),
            quarters=_collect_quarter_hours(*boundary_cols),
        )
        existing_df = table.read().where(
            _overlap_predicate(*boundary_cols, staged.metrics["quarters"], gap_s)
        )
        merged_df = merge_sessions(staged.frame.unionByName(existing_df), gap_s)
        changes_df = (
            merged_df.withColumn("gain", lit(1))
            .unionByName(existing_df.withColumn("gain", lit(-1)))
            .groupBy(*table.key)
            .agg(F.sum("gain").alias("gain"))
        )
        table.add(changes_df.where("gain != 0"), load_id, removed=col("gain") < 0)

    valid_df = reports.where("is_timed AND vehicle_id IS NOT NULL")
    return for_each_batch(
        valid_df.select("vehicle_id", event_time, "speed_kmh"),
        update_sessions,
        folder,
        interval,
    )


def merge_sessions(partial_sessions: DataFrame, gap_s: int) -> DataFrame:
    """Merge each vehicle's partial sessions that overlap or are within ``gap_s`` of each other.

    A vehicle has at most two partial sessions per ``gap_s``, regardless of its report volume.
    """
    vehicle_window = Window.partitionBy("vehicle_id").orderBy(
        "start_timestamp", "end_timestamp"
    )
    previous_max_end = F.max("end_timestamp").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "begins", col("start_timestamp") - previous_max_end > gap_s
        )
        .withColumn("session", count_if("begins").over(vehicle_window))
        .groupBy("vehicle_id", "session")
        .agg(
            F.min("start_timestamp").alias("start_timestamp"),
            F.max("end_timestamp").alias("end_timestamp"),
            F.sum("report_count").alias("report_count"),
            F.sum("standing_reports").alias("standing_reports"),
        )
        .drop("session")
    )


def stored_vehicle_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current sessions written by ``stream_vehicle_sessions``, including open ones."""
    return _sessions_table(spark, folder).read()


def _sessions_table(spark: SparkSession, folder: str) -> VersionedTable:
    schema = ", ".join(
        ["vehicle_id STRING", *(f"{name} BIGINT" for name in _SESSION_METRICS)]
    )
    return VersionedTable(
        spark,
        f"{folder}/sessions",
        schema,
        ["vehicle_id", *_SESSION_METRICS],
        "end_timestamp",
    )
