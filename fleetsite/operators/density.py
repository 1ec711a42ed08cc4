"""Fleet density by cell and hour, and the three result tables derived from it.

All outputs build on ``cell_hour_totals``. Its columns are additive, so partial aggregation before the
shuffle handles skew from busy depots, and the same totals serve batch, incremental and streaming jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    rint,
    struct,
    try_element_at,
    when,
)

from fleetsite.functions.geo import CELL_COLUMNS, CELL_PLACES
from fleetsite.functions.scores import (
    DEFAULT_WEIGHTS,
    TRUST_RULES,
    TrustRule,
    Weights,
    ev_viability_prob,
    normalized_density,
)
from fleetsite.functions.speed import (
    merged_speed_totals,
    rounded_mean_speed,
    speed_totals,
)
from fleetsite.operators.joins import broadcast_limit, join_lookup
from fleetsite.operators.reports import annotate
from fleetsite.workspace import Staged, materialize, stage

CELL_HOUR = (*CELL_COLUMNS, "hour_of_day")
SCORE_COLUMNS = (
    "trust_score",
    "hour_of_day",
    *CELL_COLUMNS,
    "density",
    "normalized_density",
    "ev_viability_prob",
)

# Column subsets, so that jobs compute only the aggregates they need.
DENSITY_TOTALS = (*CELL_HOUR, "report_count", "density")
TRAFFIC_TOTALS = (*DENSITY_TOTALS, "speed_count", "speed_hundredths")
SITE_TOTALS = (*CELL_HOUR, "density", "located_count", "located_trust")

# Trust scores are summed in fixed point (millionths), so the sum does not depend on row order.
TRUST_SCALE = 1e6
# Estimated sizes in bytes of one broadcast row and one hour-to-density map entry.
_ROW_BYTES, _ENTRY_BYTES = 64, 12


@dataclass(frozen=True)
class Scoring:
    """Scoring settings: time ``zone``, cell precision in decimal ``places``, trust rules and viability weights."""

    zone: str = "UTC"
    places: int = CELL_PLACES
    rules: Sequence[TrustRule] = TRUST_RULES
    weights: Weights = DEFAULT_WEIGHTS

    def annotate(self, flat_reports: DataFrame) -> DataFrame:
        return annotate(
            flat_reports, places=self.places, zone=self.zone, rules=self.rules
        )


DEFAULT_SCORING = Scoring()


def located_trust() -> Column:
    """Sum the trust scores of reports with a valid position, scaled by ``TRUST_SCALE``."""
    return F.sum(when(col("is_located"), rint(col("trust_score") * TRUST_SCALE)))


def cell_hour_totals(
    reports: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute additive totals per cell and hour of day, including groups with null or zero keys.

    ``density`` counts reports with a non-null vehicle ID, so a bus seen in eleven polls counts eleven
    times. ``located_count`` and ``located_trust`` cover only reports with a valid position.
    """
    return reports.groupBy(*by, *CELL_HOUR).agg(*_totals(), *extra_aggs)


@cache
def _totals() -> tuple[Column, ...]:
    return (
        count("*").alias("report_count"),
        count("vehicle_id").alias("density"),
        *speed_totals(),
        count_if("is_located").alias("located_count"),
        located_trust().alias("located_trust"),
    )


def merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two tables of cell-hour totals by summing per key, keeping the columns of ``stored``."""
    sums = [F.sum(name).alias(name) for name in stored.columns if name not in CELL_HOUR]
    return (
        stored.unionByName(new.select(*stored.columns)).groupBy(*CELL_HOUR).agg(*sums)
    )


def normalize_densities(totals: DataFrame) -> Staged:
    """Stage the totals and add ``max_density`` and ``normalized_density``.

    The maximum is collected during the write, which avoids a second pass or a single-task stage.
    """
    staged = stage(totals, max_density=F.max("density"))
    max_density = lit(staged.metrics["max_density"] or 0).cast("long")
    normalized = normalized_density("density", max_density)
    return staged.select(
        "*", max_density.alias("max_density"), normalized.alias("normalized_density")
    )


def cell_hour_density(reports: DataFrame) -> Staged:
    """Compute the normalized density per cell and hour."""
    return normalize_densities(cell_hour_totals(reports).select(*DENSITY_TOTALS))


def score_reports(
    reports: DataFrame,
    densities: Staged | None = None,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Add ``density``, ``normalized_density`` and ``ev_viability_prob`` to each report.

    By default, densities are computed from ``reports``. Pass historical densities to score new or
    streaming reports against them; missing cell-hour keys get density 0.
    """
    densities = densities or cell_hour_density(reports)
    normalized = normalized_density(
        "density", lit(densities.metrics["max_density"] or 0)
    )
    return (
        _with_density(reports, densities)
        .withColumn("normalized_density", normalized)
        .withColumn(
            "ev_viability_prob",
            ev_viability_prob("normalized_density", "trust_score", weights),
        )
    )


def _with_density(reports: DataFrame, densities: Staged) -> DataFrame:
    lookup = densities.select(*CELL_HOUR, "density")
    join_keys = CELL_HOUR
    density = col("density")
    if lookup.rows > broadcast_limit(lookup):
        # Pack each cell into one row with an hour-to-density map, so a much larger lookup can be broadcast.
        hour = coalesce("hour_of_day", lit(-1))
        density_by_hour = map_from_entries(collect_list(struct(hour, density))).alias(
            "density"
        )
        cells = stage(lookup.frame.groupBy(*CELL_COLUMNS).agg(density_by_hour))
        effective_rows = cells.rows + lookup.rows * _ENTRY_BYTES // _ROW_BYTES
        lookup = replace(cells, rows=effective_rows)
        join_keys = CELL_COLUMNS
        density = try_element_at(density, hour)
    return join_lookup(reports, lookup, join_keys).withColumn(
        "density", coalesce(density, lit(0))
    )


def ev_viability_hubs(
    flat_reports: DataFrame,
    densities: Staged | None = None,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Score flattened reports, returning the input columns followed by ``SCORE_COLUMNS``."""
    scored = score_reports(scoring.annotate(flat_reports), densities, scoring.weights)
    return scored.select(*flat_reports.columns, *SCORE_COLUMNS)


def traffic_bottlenecks(totals: DataFrame) -> DataFrame:
    """Roll up cell-hour totals to mean speed and traffic volume per cell."""
    return (
        totals.groupBy(*CELL_COLUMNS)
        .agg(*merged_speed_totals(), F.sum("density").alias("vehicle_count"))
        .select(
            *CELL_COLUMNS, rounded_mean_speed().alias("avg_speed_kmh"), "vehicle_count"
        )
    )


def fleet_density_hourly(totals: DataFrame) -> DataFrame:
    """Roll up cell-hour totals to traffic volume per hour of day."""
    return totals.groupBy("hour_of_day").agg(
        F.sum("density").alias("total_active_vehicles")
    )


def score_report_groups(
    reports: DataFrame, *by: Column | str, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Apply ``score_reports`` to pre-aggregated reports, using one scan and no report-level join.

    Reports with the same cell, hour and trust score get identical scores. Returns one row per such
    group, further split by any ``by`` columns, with the report count in ``copies``.
    """
    report_groups = materialize(
        reports.groupBy(*by, *CELL_HOUR, "trust_score").agg(
            count("*").alias("copies"), count("vehicle_id").alias("identified")
        )
    )
    totals = report_groups.groupBy(*CELL_HOUR).agg(
        F.sum("copies").alias("report_count"), F.sum("identified").alias("density")
    )
    return score_reports(
        report_groups.drop("identified"), normalize_densities(totals), weights
    )


def weighted_mean(column_name: str) -> Column:
    """Return the mean of a column, weighted by the report count in ``copies``."""
    return F.sum(col(column_name) * col("copies")) / F.sum("copies")


def source_contributions(reports: DataFrame) -> DataFrame:
    """Score several feeds together, then aggregate by ``source`` and cell."""
    return (
        score_report_groups(reports, "source")
        .groupBy("source", *CELL_COLUMNS)
        .agg(
            F.sum("copies").alias("report_count"),
            F.max("density").alias("peak_density"),
            weighted_mean("trust_score").alias("mean_trust"),
            weighted_mean("ev_viability_prob").alias("mean_viability"),
        )
    )
