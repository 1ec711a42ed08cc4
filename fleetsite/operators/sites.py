"""Score and rank grid cells as candidate charging sites, and build their map layers.

Viability is linear in density and trust, so a cell's mean is derived from its cell-hour totals without
joining or shuffling individual reports. Only located reports define a site, but all reports count towards
the maximum density, so the scores match those of ``score_reports``.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    lit,
    negative,
    when,
)

from fleetsite.functions.geo import CELL_COLUMNS
from fleetsite.functions.numeric import round_half_away, safe_divide
from fleetsite.functions.scores import (
    DEFAULT_WEIGHTS,
    Weights,
    ev_viability_prob,
    normalized_density,
)
from fleetsite.functions.speed import merged_speed_totals, rounded_mean_speed
from fleetsite.operators.density import (
    CELL_HOUR,
    SITE_TOTALS,
    TRUST_SCALE,
    cell_hour_totals,
    normalize_densities,
)
from fleetsite.operators.ordering import top_n_rows
from fleetsite.operators.reports import located, filter_located_and_timed
from fleetsite.workspace import materialize, stage

SHORTLIST = 20


def site_totals(reports: DataFrame) -> DataFrame:
    """Compute the cell-hour totals needed for site scoring, including ``max_density``."""
    return normalize_densities(cell_hour_totals(reports).select(*SITE_TOTALS)).frame


def site_scores(
    totals: DataFrame,
    *extra_aggs: Column,
    by: Sequence[str] = (),
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Compute ``report_count`` and mean report scores for each cell with a located report."""
    report_count = F.sum("located_count")
    mean_density = (
        F.sum(col("located_count") * col("density").cast("double")) / report_count
    )
    return (
        totals.where("located_count > 0")
        .groupBy(*by, *CELL_COLUMNS)
        .agg(
            report_count.alias("report_count"),
            normalized_density(mean_density, F.max("max_density")).alias(
                "mean_density"
            ),
            (F.sum("located_trust") / report_count / TRUST_SCALE).alias("mean_trust"),
            *extra_aggs,
        )
        .withColumn(
            "mean_viability", ev_viability_prob("mean_density", "mean_trust", weights)
        )
    )


def site_order() -> list[Column]:
    """Return ascending sort keys, best site first: viability to 6 decimals, report count, then position."""
    viability = round_half_away("mean_viability", 6)
    return [negative(viability), negative("report_count"), *map(col, CELL_COLUMNS)]


def best_sites(
    scores: DataFrame, top_n: int = SHORTLIST, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top rows of ``site_scores``, overall or per group, with a 1-based ``site_rank``."""
    return top_n_rows(scores, site_order(), top_n, "site_rank", group_cols)


def best_site_positions(
    reports: DataFrame, top_n: int = SHORTLIST, weights: Weights = DEFAULT_WEIGHTS
) -> list[tuple[float, float]]:
    """Collect the latitude and longitude of the ``top_n`` best sites in rank order."""
    top_sites = (
        site_scores(site_totals(reports), weights=weights)
        .orderBy(*site_order())
        .limit(top_n)
    )
    return [(site.cluster_lat, site.cluster_lon) for site in top_sites.collect()]


def rank_charging_sites(
    reports: DataFrame, top_n: int = SHORTLIST, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the top charging sites in rank order. Distinct vehicles are counted only for those cells."""
    top_sites = best_sites(site_scores(site_totals(reports), weights=weights), top_n)
    return (
        located(reports)
        .select(*CELL_COLUMNS, "vehicle_id")
        .join(broadcast(top_sites), list(CELL_COLUMNS))
        .groupBy("site_rank", *CELL_COLUMNS, "mean_viability", "report_count")
        .agg(_distinct_vehicles())
        .orderBy("site_rank")
        .limit(top_n)
    )


def site_map(
    reports: DataFrame,
    hours: Collection[int] | None = None,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Compute traffic, speed and viability per cell. Filtering by ``hours`` does not rescale the scores."""
    is_located = col("is_located")
    # Unlocated reports still count towards density, but are excluded from a cell's speed and trust.
    masked_reports = reports.withColumns(
        {name: when(is_located, col(name)) for name in ("speed_kmh", "trust_score")}
    )
    totals = normalize_densities(
        cell_hour_totals(masked_reports, F.max("trust_score").alias("max_trust"))
    ).frame
    if hours is not None:
        hour_filter = col("hour_of_day").isin(list(hours))
        totals = totals.where(hour_filter)
        reports = reports.where(hour_filter)
    cells = site_scores(
        totals,
        *merged_speed_totals(),
        F.max("density").alias("peak_density"),
        F.max(ev_viability_prob("normalized_density", "max_trust", weights)).alias(
            "max_viability"
        ),
        weights=weights,
    )
    vehicle_counts = located(reports).groupBy(*CELL_COLUMNS).agg(_distinct_vehicles())
    return cells.join(vehicle_counts, list(CELL_COLUMNS)).select(
        *CELL_COLUMNS,
        "report_count",
        "distinct_vehicles",
        rounded_mean_speed().alias("avg_speed_kmh"),
        "peak_density",
        "mean_viability",
        "max_viability",
    )


def top_sites_by_hour(
    reports: DataFrame, top_n: int = 5, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the top cells for each hour of day, with density normalized over the whole input."""
    scores = site_scores(
        site_totals(reports).where("hour_of_day IS NOT NULL"),
        by=["hour_of_day"],
        weights=weights,
    )
    return best_sites(scores, top_n, ["hour_of_day"]).select(
        "hour_of_day", "site_rank", *CELL_COLUMNS, "mean_viability", "report_count"
    )


def site_weight_sensitivity(
    reports: DataFrame,
    density_percents: Sequence[int] = (10, 30, 50, 70, 90),
    top_n: int = SHORTLIST,
) -> DataFrame:
    """Rank sites under each density weight, alongside each cell's rank under the default weight."""
    default_percent = round(DEFAULT_WEIGHTS.density * 100)
    weight = col("density_percent") / 100
    weighted_score = weight * col("mean_density") + (1 - weight) * col("mean_trust")
    rescored = (
        site_scores(site_totals(reports))
        .withColumn(
            "density_percent",
            explode(lit(sorted({*density_percents, default_percent}))),
        )
        .withColumn("mean_viability", weighted_score)
    )
    default_rank = F.max(
        when(col("density_percent") == default_percent, col("site_rank"))
    )
    return (
        best_sites(rescored, top_n, ["density_percent"])
        .withColumn(
            "default_rank", default_rank.over(Window.partitionBy(*CELL_COLUMNS))
        )
        .where(col("density_percent").isin(list(density_percents)))
        .select(
            "density_percent",
            "site_rank",
            *CELL_COLUMNS,
            "mean_viability",
            "default_rank",
        )
    )


def daily_site_stability(
    reports: DataFrame, top_n: int = SHORTLIST, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Rank sites per day, and summarise how often and how high each cell ranks in the daily ``top_n``."""
    daily_totals = cell_hour_totals(reports.where("is_timed"), by=["report_date"])
    totals = materialize(daily_totals.select("report_date", *SITE_TOTALS))
    # Small enough to broadcast: one row per date, at most a century's worth.
    daily_max = totals.groupBy("report_date").agg(F.max("density").alias("max_density"))
    scores = site_scores(
        totals.join(broadcast(daily_max), "report_date"),
        by=["report_date"],
        weights=weights,
    )
    return (
        best_sites(scores, top_n, ["report_date"])
        .groupBy(*CELL_COLUMNS)
        .agg(
            count("*").alias("days_in_top"),
            F.min("site_rank").alias("best_rank"),
            F.max("site_rank").alias("worst_rank"),
            avg("mean_viability").alias("mean_viability"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
        )
    )


def distinct_visit_viability(reports: DataFrame) -> DataFrame:
    """Compute viability per cell and hour, counting each vehicle once a day regardless of polling rate."""
    visits = stage(
        filter_located_and_timed(reports)
        .groupBy(*CELL_HOUR)
        .agg(
            count("vehicle_id").alias("density"),
            count_distinct("vehicle_id", "report_date").alias("visit_count"),
            avg("trust_score").alias("mean_trust"),
        ),
        most=F.max("visit_count"),
    )
    normalized_visits = safe_divide("visit_count", lit(visits.metrics["most"] or 0))
    return visits.frame.select(
        *CELL_HOUR,
        "density",
        "visit_count",
        normalized_visits.alias("normalized_visits"),
        "mean_trust",
        ev_viability_prob(normalized_visits, "mean_trust").alias("visit_viability"),
    )


def fleet_density_clusters(reports: DataFrame) -> DataFrame:
    """Assign each located cell-hour a high, medium or low tier by thirds of the maximum density."""
    located_vehicle = when(col("is_located"), col("vehicle_id"))
    totals = cell_hour_totals(
        reports, count_distinct(located_vehicle).alias("distinct_vehicles")
    )
    scaled_density = col("density") * 3
    max_density = col("max_density")
    tier = (
        when(max_density == 0, "low")
        .when(scaled_density >= max_density * 2, "high")
        .when(scaled_density >= max_density, "medium")
        .otherwise("low")
    )
    return (
        normalize_densities(
            totals.select(*CELL_HOUR, "density", "distinct_vehicles", "located_count")
        )
        .frame.where("located_count > 0")
        .select(
            *CELL_HOUR,
            "density",
            "distinct_vehicles",
            "normalized_density",
            tier.alias("tier"),
        )
    )


def _distinct_vehicles() -> Column:
    return count_distinct("vehicle_id").alias("distinct_vehicles")
