"""Incremental updates to stored tables. Every job in this module is idempotent."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    date_from_unix_date,
    lit,
    negative,
    struct,
    unix_date,
    when,
)

from fleetsite.functions.geo import CELL_COLUMNS
from fleetsite.operators.density import merge_totals, cell_hour_totals
from fleetsite.operators.grid import (
    REVISIONS_SCHEMA,
    ReadingPaths,
    demand_readings,
    demand_revisions,
    demand_series,
)
from fleetsite.operators.reports import (
    annotate,
    flatten_vehicle_positions,
    filter_located_and_timed,
    filter_tracked,
)
from fleetsite.session import tuned_for_small_files
from fleetsite.sinks.parquet import read_or_empty, replace_partitions
from fleetsite.sinks.versioned import LoadId, VersionedTable
from fleetsite.sources.files import read_file_stream
from fleetsite.sources.snapshots import parse_snapshots
from fleetsite.streaming.control import for_each_batch
from fleetsite.workspace import observe_metrics

_CELL = "cluster_lat DOUBLE, cluster_lon DOUBLE"
_TOTALS_SCHEMA = (
    f"{_CELL}, hour_of_day INT, report_count BIGINT, density BIGINT, speed_count BIGINT, "
    "speed_hundredths DOUBLE"
)
_POSITIONS_SCHEMA = (
    "vehicle_id STRING, vehicle_timestamp BIGINT, feed_timestamp BIGINT, latitude DOUBLE, "
    "longitude DOUBLE, first_seen BIGINT"
)
_VISITS_SCHEMA = (
    f"report_date DATE, {_CELL}, vehicle_id STRING, reports BIGINT, load STRING"
)
_DAILY_SCHEMA = (
    f"{_CELL}, report_count BIGINT, distinct_vehicles BIGINT, added_count BIGINT, "
    "last_load STRING, report_date DATE"
)


def merge_new_snapshots(spark: SparkSession, raw_dir: str, base_dir: str) -> None:
    """Merge unprocessed snapshot files into the cell-hour totals under ``base_dir``.

    Spark's file stream source tracks processed files by name, not by modification time.
    """
    table = _snapshot_totals_table(spark, base_dir)

    def merge_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        reports_df = annotate(flatten_vehicle_positions(parse_snapshots(batch_df)))
        table.replace(merge_totals(table.read(), cell_hour_totals(reports_df)), load_id)

    file_stream = read_file_stream(spark, raw_dir, f"{base_dir}/overlooked")
    with tuned_for_small_files(spark):
        for_each_batch(
            file_stream, merge_batch, base_dir, interval=None
        ).awaitTermination()


def read_snapshot_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the totals maintained by ``merge_new_snapshots``, with the sum of speeds in km/h."""
    totals_df = _snapshot_totals_table(spark, base_dir).read()
    return totals_df.withColumn("speed_sum_kmh", col("speed_hundredths") / 100).drop(
        "speed_hundredths"
    )


def _snapshot_totals_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{base_dir}/totals", _TOTALS_SCHEMA)


def upsert_latest_positions(reports_df: DataFrame, path: str) -> None:
    """Upsert reports into the table of each vehicle's last known position.

    Existing and new rows are ranked by the same key, so load order and replays don't affect the result.
    """
    table = VersionedTable(reports_df.sparkSession, path, _POSITIONS_SCHEMA)
    updates_df = filter_tracked(reports_df).withColumn(
        "first_seen", col("vehicle_timestamp")
    )
    recency_key = struct(
        "vehicle_timestamp",
        "feed_timestamp",
        negative("latitude").alias("south"),
        negative("longitude").alias("west"),
    )
    table.replace(
        table.read()
        .unionByName(updates_df.select(*table.schema.names))
        .groupBy("vehicle_id")
        .agg(
            F.max(recency_key).alias("latest"), F.min("first_seen").alias("first_seen")
        )
        .select("vehicle_id", "latest.*", "first_seen")
        .withColumns({"latitude": negative("south"), "longitude": negative("west")})
    )


def read_latest_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by ``upsert_latest_positions``."""
    return VersionedTable(spark, path, _POSITIONS_SCHEMA).read()


def upsert_demand_series(
    grid_polls_df: DataFrame,
    path: str,
    load_id: LoadId,
    reading_paths: ReadingPaths = ReadingPaths(),
) -> None:
    """Upsert grid responses into the stored demand series. The latest capture takes precedence."""
    table = VersionedTable(grid_polls_df.sparkSession, path, REVISIONS_SCHEMA)
    table.replace(
        demand_revisions(
            table.read().unionByName(demand_readings(grid_polls_df, reading_paths))
        ),
        load_id,
    )


def read_demand_series(spark: SparkSession, path: str) -> DataFrame:
    """Read the series maintained by ``upsert_demand_series``."""
    return demand_series(VersionedTable(spark, path, REVISIONS_SCHEMA).read())


def backfill_daily_totals(reports_df: DataFrame, base_dir: str, load_name: str) -> None:
    """Add a named load of reports to the daily cell totals, overwriting only the affected date partitions.

    Distinct counts are not additive, so report counts per day, cell and vehicle are stored under
    each load's name, and the affected dates are recomputed from them.
    """
    if not re.fullmatch(r"[\w-]+", load_name):
        raise ValueError(
            f"A load's name may hold letters, digits, '_' and '-', unlike {load_name!r}"
        )
    group_cols = ["report_date", *CELL_COLUMNS]
    new_visits_df, get_metrics = observe_metrics(
        filter_located_and_timed(reports_df)
        .groupBy(*group_cols, "vehicle_id")
        .agg(count("*").alias("reports"))
        .sortWithinPartitions("report_date"),
        days=collect_set(unix_date("report_date")),
    )
    new_visits_df.write.mode("overwrite").parquet(f"{base_dir}/visits/load={load_name}")

    affected_dates = [date_from_unix_date(lit(day)) for day in get_metrics()["days"]]
    totals_df = (
        read_or_empty(reports_df.sparkSession, f"{base_dir}/visits", _VISITS_SCHEMA)
        .where(col("report_date").isin(affected_dates))
        .groupBy(*group_cols)
        .agg(
            F.sum("reports").alias("report_count"),
            count_distinct("vehicle_id").alias("distinct_vehicles"),
            F.sum(when(col("load") == load_name, col("reports")).otherwise(0)).alias(
                "added_count"
            ),
            lit(load_name).alias("last_load"),
        )
    )
    replace_partitions(totals_df, f"{base_dir}/totals", by="report_date")


def read_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the ``backfill_daily_totals`` output, with each day's ``last_load`` and the count it added."""
    return read_or_empty(spark, f"{base_dir}/totals", _DAILY_SCHEMA)
