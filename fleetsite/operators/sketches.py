"""Approximate aggregations in bounded memory, for maps over very long histories."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    ceil,
    col,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from fleetsite.functions.geo import AREA_COLUMNS, CELL_COLUMNS, POSITION_COLUMNS
from fleetsite.functions.speed import has_plausible_speed
from fleetsite.operators.joins import join_lookup
from fleetsite.operators.reports import located, filter_tracked
from fleetsite.workspace import stage

# 2^13 registers: a standard error of about 1.2%, in at most 8 kB. Small sets are nearly exact.
SKETCH_BITS = 13


def distinct_sketch(*columns: str) -> Column:
    """Build a mergeable HyperLogLog sketch of the combinations of ``columns``, skipping any with a null."""
    all_non_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    # Hash first to support multiple columns and empty strings, which the sketch would otherwise skip.
    return hll_sketch_agg(when(all_non_null, xxhash64(*columns)), SKETCH_BITS)


def approx_vehicles_per_cell(reports: DataFrame) -> DataFrame:
    """Estimate distinct vehicles and trips per cell in one pass with one small shuffle."""
    return (
        located(reports)
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.count("*").alias("report_count"),
            hll_sketch_estimate(distinct_sketch("vehicle_id")).alias("approx_vehicles"),
            hll_sketch_estimate(distinct_sketch("trip_id", "start_date")).alias(
                "approx_trips"
            ),
        )
    )


def approx_speed_quantiles(reports: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 15th, 50th and 85th speed percentiles per route and hour, within ``rank_error``."""
    quantiles = {"p15_kmh": 0.15, "p50_kmh": 0.5, "p85_kmh": 0.85}
    estimates = percentile_approx(
        "speed_kmh", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        reports.where(col("is_timed") & has_plausible_speed())
        .groupBy("route_id", "hour_of_day")
        .agg(
            F.count("*").alias("speed_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def approx_busiest_cells(reports: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the cells with at least ``min_share`` of all traffic.

    The counts are in fact exact: partial aggregation before the shuffle is cheaper than a sketch.
    """
    vehicle_reports = located(reports).where("vehicle_id IS NOT NULL")
    counts = stage(
        vehicle_reports.groupBy(*CELL_COLUMNS).agg(F.count("*").alias("approx_count")),
        total=F.sum("approx_count"),
    )
    total = counts.metrics["total"] or 0
    busiest_cells = counts.frame.where(
        col("approx_count") >= round(min_share * total, 6)
    )
    return busiest_cells.withColumn("total_reports", lit(total).cast("long"))


def daily_area_sketches(reports: DataFrame) -> DataFrame:
    """Build a bounded-size summary per area and day: the report count and a sketch of distinct vehicles."""
    return (
        filter_tracked(reports)
        .groupBy(*AREA_COLUMNS, "report_date")
        .agg(
            F.count("*").alias("report_count"),
            distinct_sketch("vehicle_id").alias("vehicles"),
        )
    )


def trailing_week_fleet(sketches: DataFrame) -> DataFrame:
    """Compute rolling 7-day report counts and vehicle estimates for each row of ``daily_area_sketches``."""
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(
            *AREA_COLUMNS, date_add("report_date", col("age")).alias("report_date")
        )
        .agg(
            F.sum("report_count").alias("week_reports"),
            hll_sketch_estimate(hll_union_agg("vehicles")).alias(
                "approx_week_vehicles"
            ),
            F.min("age").alias("age"),
        )
        .where("age = 0")
        .drop("age")
    )


def sample_map_points(
    reports: DataFrame, samples_per_area: int = 20, seed: int = 0
) -> DataFrame:
    """Sample each area's reports uniformly, with weights that sum to the area's report count.

    An area's reports are ordered deterministically, by hash bucket and then by content, and row indices
    are sampled from that order. Per-bucket counts identify the buckets containing those indices, and only
    their reports are shuffled. The sample is therefore the same under any partitioning and after any retry,
    and the number of shuffled rows grows only with the square root of an area's size.
    """
    content_cols = ["vehicle_id", "vehicle_timestamp", *POSITION_COLUMNS]
    size, count = col("size"), col("count")

    def sample_next_index(acc: Column, upper_bound: Column) -> Column:
        # Floyd's sampling algorithm, which makes every set of indices equally likely.
        index = pmod(xxhash64(lit(seed), upper_bound, *AREA_COLUMNS), upper_bound + 1)
        return array_append(
            acc, when(array_contains(acc, index), upper_bound).otherwise(index)
        )

    def filter_sampled(
        counts: DataFrame, group_cols: list[str], sort_cols: list[str]
    ) -> DataFrame:
        """Keep rows whose index range in their group contains any of ``places``, rebased to the range's start."""
        offset = col("before")
        indices_in_range = F.filter(
            "places", lambda index: index.between(offset, offset + count - 1)
        )
        return (
            counts.withColumn(
                "before",
                F.sum(count).over(Window.partitionBy(*group_cols).orderBy(*sort_cols))
                - count,
            )
            .withColumn(
                "places", transform(indices_in_range, lambda index: index - offset)
            )
            .where(F.size("places") > 0)
        )

    reports = located(reports).select(*AREA_COLUMNS, *content_cols)
    area_sizes = stage(reports.groupBy(*AREA_COLUMNS).agg(F.count("*").alias("size")))
    upper_bounds = sequence(greatest(size - samples_per_area, lit(0)), size - 1)
    indices = area_sizes.frame.select(
        *AREA_COLUMNS,
        aggregate(upper_bounds, array().cast("array<long>"), sample_next_index).alias(
            "places"
        ),
    )
    bucket_keys = [*AREA_COLUMNS, "bucket"]
    reports = join_lookup(reports, area_sizes, AREA_COLUMNS).withColumn(
        "bucket", xxhash64(*content_cols) % ceil(2 * sqrt(size))
    )
    buckets = filter_sampled(
        reports.groupBy(*bucket_keys).count().join(indices, list(AREA_COLUMNS)),
        list(AREA_COLUMNS),
        ["bucket"],
    )
    candidates = join_lookup(
        reports, stage(buckets.select(*bucket_keys, "places")), bucket_keys
    ).where(isnotnull("places"))
    sample = filter_sampled(
        candidates.groupBy(*bucket_keys, "size", "places", *content_cols).count(),
        bucket_keys,
        content_cols,
    )
    weight = size / least(size, lit(samples_per_area))
    return sample.select(
        *AREA_COLUMNS,
        *content_cols,
        explode(array_repeat(weight, F.size("places"))).alias("weight"),
    )
