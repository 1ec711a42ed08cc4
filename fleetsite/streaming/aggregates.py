"""Streaming aggregations keyed by map cell or time, whose state suits Spark's state store.

Each micro-batch emits and writes only the keys that it updated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fleetsite.functions.geo import CELL_COLUMNS
from fleetsite.functions.scores import (
    DEFAULT_WEIGHTS,
    Weights,
    ev_viability_prob,
    normalized_density,
)
from fleetsite.functions.speed import rounded_mean_speed, speed_totals
from fleetsite.operators.density import CELL_HOUR, TRUST_SCALE, located_trust
from fleetsite.operators.grid import fleet_grid_timeline
from fleetsite.operators.sites import SHORTLIST, best_sites
from fleetsite.sinks.versioned import LoadId, VersionedTable
from fleetsite.streaming.control import for_each_batch
from fleetsite.workspace import Staged, materialize, stage

_CELL_SCHEMA = "cluster_lat DOUBLE, cluster_lon DOUBLE"
_SITE_SCHEMA = (
    f"{_CELL_SCHEMA}, report_count BIGINT, mean_density DOUBLE, mean_trust DOUBLE"
)
# Each table's schema and key columns.
_TABLES = {
    "cell_hour_density": (
        f"{_CELL_SCHEMA}, hour_of_day INT, density BIGINT",
        CELL_HOUR,
    ),
    "traffic_bottlenecks": (
        f"{_CELL_SCHEMA}, avg_speed_kmh DOUBLE, vehicle_count BIGINT",
        CELL_COLUMNS,
    ),
    "fleet_density_hourly": (
        "hour_of_day INT, total_active_vehicles BIGINT",
        ["hour_of_day"],
    ),
    "sites": (_SITE_SCHEMA, CELL_COLUMNS),
    "contenders": (_SITE_SCHEMA, ()),
    "site_ranking": (
        f"site_rank INT, {_CELL_SCHEMA}, mean_viability DOUBLE, report_count BIGINT",
        (),
    ),
    "timeline": (
        "slot_start BIGINT, total_active_vehicles BIGINT, standing_reports BIGINT, demand_mw DOUBLE",
        ["slot_start"],
    ),
}
TRAFFIC_TABLES = ("cell_hour_density", "traffic_bottlenecks", "fleet_density_hourly")

_CANDIDATES_PER_RANK = 25
# Scores closer than this may tie, because sites are ranked to six decimal places.
_MIN_SCORE_MARGIN = 2e-6


def live_table(spark: SparkSession, folder: str, name: str) -> VersionedTable:
    """Return the named table that this module's jobs maintain under ``folder``."""
    return VersionedTable(spark, f"{folder}/{name}", *_TABLES[name])


def stream_traffic_tables(
    reports: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the ``TRAFFIC_TABLES``, reading each report once.

    The maximum density is stored as table metadata, so when it grows ``read_densities`` renormalizes
    all densities on read without rewriting any rows.
    """
    tables = {
        name: live_table(reports.sparkSession, folder, name) for name in TRAFFIC_TABLES
    }
    table_name = col("table_name")
    density = col("density")

    def build_grouping_key(name: str) -> Column:
        key_columns = [
            when(lit(column in tables[name].key), col(column)).alias(column)
            for column in CELL_HOUR
        ]
        return struct(lit(name).alias("table_name"), *key_columns)

    def upsert_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        updates = stage(
            batch_df, peak=F.max(when(table_name == TRAFFIC_TABLES[0], density))
        )
        max_density = max(
            updates.metrics["peak"] or 0,
            tables[TRAFFIC_TABLES[0]].notes().get("max_density", 0),
        )
        measures = {
            "vehicle_count": density,
            "total_active_vehicles": density,
            "avg_speed_kmh": rounded_mean_speed(),
        }
        for name, table in tables.items():
            table.add(
                updates.frame.where(table_name == name).withColumns(measures),
                load_id,
                max_density=max_density,
            )

    totals_df = (
        reports.select(
            inline(array(*map(build_grouping_key, TRAFFIC_TABLES))),
            "vehicle_id",
            "speed_kmh",
        )
        .groupBy(table_name, *CELL_HOUR)
        .agg(F.count("vehicle_id").alias("density"), *speed_totals())
    )
    return for_each_batch(totals_df, upsert_batch, folder, interval, mode="update")


def read_densities(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``cell_hour_density``, adding each density normalized by the maximum."""
    table = live_table(spark, folder, "cell_hour_density")
    df = table.read()
    max_density = table.notes().get("max_density", 0)
    return df.withColumn(
        "normalized_density", normalized_density("density", lit(max_density))
    )


def stacked_traffic_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Union the ``TRAFFIC_TABLES``, tagging rows with ``table_name`` and renaming counts to ``vehicle_count``."""
    renames = {"density": "vehicle_count", "total_active_vehicles": "vehicle_count"}
    table_dfs = [
        read_densities(spark, folder),
        *(live_table(spark, folder, name).read() for name in TRAFFIC_TABLES[1:]),
    ]
    tagged_dfs = [
        df.withColumnsRenamed(renames).select(lit(name).alias("table_name"), "*")
        for name, df in zip(TRAFFIC_TABLES, table_dfs)
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def stream_site_ranking(
    reports: DataFrame,
    folder: str,
    interval: str | None = None,
    count: int = SHORTLIST,
    weights: Weights = DEFAULT_WEIGHTS,
) -> StreamingQuery:
    """Incrementally update ``site_ranking``, even though any report can rescale all scores.

    The maximum density never decreases, so a cell's score cannot rise without new reports. Each batch
    therefore ranks only its updated cells and the candidates stored in ``contenders``. The metadata
    value ``bar`` is an upper bound on all other scores: the highest score any cell had when it was
    excluded. All sites are rescanned only if the lowest shortlisted score no longer exceeds that
    bound by more than ``_MIN_SCORE_MARGIN``.
    """
    names = "sites", "contenders", "site_ranking"
    sites, candidates, ranking = (
        live_table(reports.sparkSession, folder, name) for name in names
    )
    max_candidates = count * _CANDIDATES_PER_RANK
    rank = col("site_rank")
    score = col("mean_viability")

    def rank_cells(cells_df: DataFrame, max_density: int) -> Staged:
        viability = ev_viability_prob(
            normalized_density("mean_density", lit(max_density)), "mean_trust", weights
        )
        return stage(
            best_sites(
                cells_df.withColumn("mean_viability", viability), max_candidates + 1
            ),
            last=F.min(when(rank <= count, score)),
            bar=F.max(when(rank > max_candidates, score)),
        )

    def update_ranking(batch_df: DataFrame, load_id: LoadId) -> None:
        updates = stage(batch_df, peak=F.max("peak_density"))
        metadata = candidates.notes()
        cells_df = updates.frame.where("report_count > 0").drop("peak_density")
        sites.add(cells_df, load_id)
        max_density = max(updates.metrics["peak"] or 0, metadata.get("max_density", 0))
        upper_bound = metadata.get("bar")
        ranked = rank_cells(
            candidates.read()
            .join(cells_df, list(CELL_COLUMNS), "left_anti")
            .unionByName(cells_df),
            max_density,
        )
        if (
            upper_bound is not None
            and ranked.metrics["last"] <= upper_bound + _MIN_SCORE_MARGIN
        ):
            ranked = rank_cells(sites.read(), max_density)
            upper_bound = None
        upper_bound = max({upper_bound, ranked.metrics["bar"]} - {None}, default=None)
        ranking.replace(ranked.frame.where(rank <= count), load_id)
        candidates.replace(
            ranked.frame.where(rank <= max_candidates),
            load_id,
            max_density=max_density,
            bar=upper_bound,
        )

    return for_each_batch(
        _site_totals(reports), update_ranking, folder, interval, mode="update"
    )


def _site_totals(reports: DataFrame) -> DataFrame:
    """Aggregate all hours into one state row per cell, so an update emits the cell's complete totals."""
    hour_filters = [f"hour_of_day <=> {hour}" for hour in ("NULL", *range(24))]
    densities = [
        f"COUNT_IF({in_hour} AND vehicle_id IS NOT NULL)" for in_hour in hour_filters
    ]
    weighted_densities = [
        f"DOUBLE({density}) * COUNT_IF({in_hour} AND is_located)"
        for in_hour, density in zip(hour_filters, densities)
    ]
    located_count = count_if("is_located")
    return reports.groupBy(*CELL_COLUMNS).agg(
        located_count.alias("report_count"),
        try_divide(expr(" + ".join(weighted_densities)), located_count).alias(
            "mean_density"
        ),
        (try_divide(located_trust(), located_count) / TRUST_SCALE).alias("mean_trust"),
        expr(f"GREATEST({', '.join(densities)})").alias("peak_density"),
    )


def stream_timeline(
    reports: DataFrame, readings: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update the ``timeline`` of fleet activity and grid demand as data arrives on either stream."""
    table = live_table(reports.sparkSession, folder, "timeline")

    def upsert_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        # Materialize the batch even if the table already has it, so that Spark commits its state.
        table.add(materialize(batch_df), load_id)

    return for_each_batch(
        fleet_grid_timeline(reports, readings),
        upsert_batch,
        folder,
        interval,
        mode="update",
    )
