"""Traffic density and speed aggregations by location and time."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    negative,
    rint,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from fleetsite.functions.epochs import (
    epoch_day,
    day_of_week,
    hour_of_day,
    to_local_epoch,
)
from fleetsite.functions.geo import (
    CELL_COLUMNS,
    CELL_PLACES,
    geo_bin,
    lattice_id,
    lattice_tile_id,
    lattice_width,
    lattice_position_columns,
)
from fleetsite.functions.numeric import floor_to
from fleetsite.functions.speed import (
    has_plausible_speed,
    is_moving,
    mean_speed,
    merged_speed_totals,
    rounded_mean_speed,
    speed_totals,
)
from fleetsite.operators.density import CELL_HOUR
from fleetsite.operators.ordering import exact_percentiles, top_n_rows, value_counts
from fleetsite.operators.reports import located, filter_located_and_timed
from fleetsite.workspace import materialize, stage


def fleet_density_local_time(reports: DataFrame, zone: str) -> DataFrame:
    """Aggregate fleet activity by local weekday and hour in ``zone``, accounting for DST changes."""
    return (
        reports.where("is_timed")
        .select("vehicle_id", to_local_epoch("vehicle_timestamp", zone).alias("clock"))
        .groupBy("vehicle_id", floor_to("clock", 3600).alias("clock"))
        .agg(count("vehicle_id").alias("identified"))
        .groupBy(
            day_of_week("clock").alias("day_of_week"),
            hour_of_day("clock").alias("hour_of_day"),
        )
        .agg(
            F.sum("identified").alias("total_active_vehicles"),
            count_distinct("vehicle_id").alias("distinct_vehicles"),
            count_distinct(epoch_day("clock")).alias("day_count"),
        )
    )


def map_zoom_levels(
    reports: DataFrame, levels: Sequence[int] = (1, 2, 3, 4)
) -> DataFrame:
    """Build the bottleneck map at each decimal precision in ``levels`` in a single pass.

    Every level bins the original coordinates, because double rounding would shift cell boundaries.
    """
    cells = [
        struct(
            lit(level).alias("zoom_level"),
            geo_bin("latitude", level).alias("cluster_lat"),
            geo_bin("longitude", level).alias("cluster_lon"),
        )
        for level in levels
    ]
    return (
        located(reports)
        .select("latitude", "longitude", "vehicle_id", "speed_kmh")
        .select("vehicle_id", "speed_kmh", inline(array(*cells)))
        .groupBy("zoom_level", *CELL_COLUMNS)
        .agg(
            count("*").alias("report_count"),
            count("vehicle_id").alias("vehicle_count"),
            count_distinct("vehicle_id").alias("distinct_vehicles"),
            *speed_totals(),
        )
        .withColumn("avg_speed_kmh", rounded_mean_speed())
        .drop("speed_count", "speed_hundredths")
    )


def neighbourhood_density(
    reports: DataFrame, decimal_places: int = CELL_PLACES
) -> DataFrame:
    """Aggregate traffic over the 3x3 block around each cell and flag local maxima.

    Each cell's count and distinct vehicles are exploded to the nine blocks that contain the cell.
    """
    offsets = [
        north * lattice_width(decimal_places) + east
        for north, east in product((-1, 0, 1), repeat=2)
    ]
    cell = col("cell")
    identified_count = col("identified")
    cell_vehicle_counts = materialize(
        located(reports)
        .groupBy(lattice_id(*CELL_COLUMNS, decimal_places).alias("cell"), "vehicle_id")
        .agg(count("vehicle_id").alias("identified"))
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        exploded = df.withColumn("offset", explode(lit(offsets)))
        return exploded.groupBy((cell - col("offset")).alias("block"))

    # Offsets are sorted by latitude, then longitude, so their array position is the tie-breaker.
    sort_key = identified_count * 10 - array_position(lit(offsets), col("offset"))
    block_counts = group_by_block(
        cell_vehicle_counts.groupBy(cell).agg(
            F.sum(identified_count).alias("identified")
        )
    ).agg(
        F.max(when(col("offset") == 0, identified_count)).alias("vehicle_count"),
        count("*").cast("int").alias("block_cells"),
        F.sum(identified_count).alias("block_count"),
        max_by("offset", sort_key).alias("leader"),
    )
    # Co-locate a vehicle's nearby cells so partial aggregation removes most duplicates before the shuffle.
    repartitioned = cell_vehicle_counts.repartition(
        "vehicle_id", lattice_tile_id(cell, 64, decimal_places)
    )
    block_vehicles = group_by_block(repartitioned).agg(
        count_distinct("vehicle_id").alias("block_vehicles")
    )
    return (
        block_counts.where("vehicle_count IS NOT NULL")
        .join(block_vehicles, "block")
        .select(
            *lattice_position_columns("block", CELL_COLUMNS, decimal_places),
            "vehicle_count",
            "block_cells",
            "block_count",
            "block_vehicles",
            (col("leader") == 0).alias("is_peak"),
        )
    )


def speed_degradation_curve(reports: DataFrame, band_width: int = 5) -> DataFrame:
    """Compute mean speed per density band and its drop from the lowest band with speed data."""
    cell_hours = reports.groupBy(*CELL_HOUR).agg(
        count("vehicle_id").alias("density"),
        count_if("is_located").alias("located_count"),
        *speed_totals(col("is_located") & has_plausible_speed()),
    )
    has_speed = col("speed_count") > 0
    bands = stage(
        cell_hours.where("located_count > 0")
        .groupBy(floor_to("density", band_width).alias("density_band"))
        .agg(F.sum("located_count").alias("report_count"), *merged_speed_totals())
        .withColumn("avg_speed_kmh", rounded_mean_speed())
        .drop("speed_hundredths"),
        free_speed=min_by("avg_speed_kmh", when(has_speed, col("density_band"))),
    )
    free_flow_speed = lit(bands.metrics["free_speed"]).cast("double")
    return bands.frame.withColumn(
        "speed_drop_kmh", free_flow_speed - col("avg_speed_kmh")
    )


def speed_density_correlation(reports: DataFrame) -> DataFrame:
    """Compute the regression slope and correlation of cell mean speed against density per hour of day."""
    cell_hours = (
        filter_located_and_timed(reports)
        .groupBy(*CELL_HOUR)
        .agg(count("vehicle_id").alias("density"), *speed_totals(has_plausible_speed()))
        .where("speed_count > 0")
        .withColumn("speed", rounded_mean_speed())
    )
    covariance = covar_pop("density", "speed")
    density_varies = F.min("density") < F.max("density")
    speed_varies = F.min("speed") < F.max("speed")
    stddev_product = stddev_pop("density") * stddev_pop("speed")
    return cell_hours.groupBy("hour_of_day").agg(
        count("*").alias("cell_count"),
        when(density_varies, try_divide(covariance, var_pop("density"))).alias(
            "slope_kmh"
        ),
        when(
            density_varies & speed_varies, try_divide(covariance, stddev_product)
        ).alias("correlation"),
    )


def cell_slowdown_by_hour(
    reports: DataFrame, free_flow_percentile: int = 85
) -> DataFrame:
    """Compare each cell's hourly mean moving speed with its free-flow speed (an exact percentile)."""
    speed_counts = value_counts(
        filter_located_and_timed(reports).where(is_moving()), *CELL_HOUR, "speed_kmh"
    )
    free_flow = exact_percentiles(
        speed_counts,
        CELL_COLUMNS,
        "speed_kmh",
        {"free_flow_kmh": free_flow_percentile},
        10,
    )
    speed_hundredths = rint(col("speed_kmh") * 100) * col("count")
    return (
        speed_counts.groupBy(*CELL_HOUR)
        .agg(
            F.sum("count").alias("speed_count"),
            F.sum(speed_hundredths).alias("speed_hundredths"),
        )
        .join(free_flow, list(CELL_COLUMNS))
        .select(
            *CELL_HOUR,
            col("speed_count").alias("report_count"),
            mean_speed().alias("mean_speed_kmh"),
            "free_flow_kmh",
            (mean_speed() / col("free_flow_kmh")).alias("speed_ratio"),
        )
    )


def route_bottlenecks(
    reports: DataFrame, top_n: int = 5, min_reports: int = 3
) -> DataFrame:
    """Return each route's slowest cells with at least ``min_reports`` reports, and its mean moving speed."""
    cell_totals = (
        located(reports)
        .where(isnotnull("route_id") & is_moving())
        .groupBy("route_id", *CELL_COLUMNS)
        .agg(*speed_totals())
    )
    route_speeds = (
        cell_totals.groupBy("route_id")
        .agg(*merged_speed_totals())
        .select("route_id", rounded_mean_speed().alias("route_speed_kmh"))
    )
    eligible_cells = cell_totals.where(col("speed_count") >= min_reports).select(
        "route_id",
        *CELL_COLUMNS,
        col("speed_count").alias("report_count"),
        rounded_mean_speed().alias("avg_speed_kmh"),
    )
    sort_keys = ["avg_speed_kmh", negative("report_count"), *CELL_COLUMNS]
    return (
        top_n_rows(eligible_cells, sort_keys, top_n, "slow_rank", ["route_id"])
        .join(route_speeds, "route_id")
        .select(
            "route_id",
            "slow_rank",
            *CELL_COLUMNS,
            "report_count",
            "avg_speed_kmh",
            "route_speed_kmh",
        )
    )
