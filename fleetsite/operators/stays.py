"""Dwell and parking detection for charging analysis. GPS fixes are defined in ``movement``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    negative,
    sequence,
    struct,
    when,
)

from fleetsite.functions.epochs import DAY_S, HOUR_S, epoch_day
from fleetsite.functions.geo import CELL_COLUMNS, POSITION_COLUMNS, distance_m, geo_bin
from fleetsite.operators.movement import (
    MAX_GAP_S,
    deduplicate_fixes,
    vehicle_day_window,
)
from fleetsite.operators.ordering import exact_percentiles
from fleetsite.operators.reports import filter_tracked
from fleetsite.workspace import materialize

MIN_DWELL_S = 300
MIN_PARKING_S = 4 * HOUR_S
MAX_PARKING_DRIFT_M = 200


def dwell_sessions(reports: DataFrame, min_dwell_s: int = MIN_DWELL_S) -> DataFrame:
    """Return sessions in which a vehicle stays in one cell for at least ``min_dwell_s``.

    Fixes are first sessionized per vehicle and day. Only a day's first and last sessions can
    cross midnight, so only those share a window partition that spans all of the vehicle's days.
    """
    day_window = vehicle_day_window()
    timestamp = col("vehicle_timestamp")
    cell = col("cell")
    continues_session = (lag(cell).over(day_window) == cell) & (
        timestamp - lag(timestamp).over(day_window) <= MAX_GAP_S
    )
    is_day_boundary = isnull(lag(timestamp).over(day_window)) | isnull(
        lead(timestamp).over(day_window)
    )
    meets_min_dwell = col("end_timestamp") - col("start_timestamp") >= min_dwell_s
    daily_sessions = (
        deduplicate_fixes(reports, carry=CELL_COLUMNS)
        .select(
            "vehicle_id",
            timestamp,
            struct(*CELL_COLUMNS).alias("cell"),
            epoch_day(timestamp).alias("day"),
        )
        .withColumns(
            {"begins": ~continues_session.eqNullSafe(True), "at_edge": is_day_boundary}
        )
        .withColumn("piece", count_if("begins").over(day_window))
        .groupBy("vehicle_id", "day", "piece", "cell")
        .agg(
            F.min(timestamp).alias("start_timestamp"),
            F.max(timestamp).alias("end_timestamp"),
            count("*").alias("fix_count"),
            bool_or("at_edge").alias("at_edge"),
        )
        .where(col("at_edge") | meets_min_dwell)
        .withColumn("inner_day", when(~col("at_edge"), col("day")))
    )

    merge_window = Window.partitionBy("vehicle_id", "inner_day").orderBy(
        "start_timestamp"
    )
    crosses_midnight = (
        (lag("day").over(merge_window) != col("day"))
        & (lag(cell).over(merge_window) == cell)
        & (
            col("start_timestamp") - lag("end_timestamp").over(merge_window)
            <= MAX_GAP_S
        )
    )
    return (
        daily_sessions.withColumn("begins", ~crosses_midnight.eqNullSafe(True))
        .withColumn("stay", count_if("begins").over(merge_window))
        .groupBy("vehicle_id", "inner_day", "stay", "cell")
        .agg(
            F.min("start_timestamp").alias("start_timestamp"),
            F.max("end_timestamp").alias("end_timestamp"),
            F.sum("fix_count").alias("fix_count"),
        )
        .where(meets_min_dwell)
        .withColumn("dwell_s", col("end_timestamp") - col("start_timestamp"))
        .select(
            "vehicle_id",
            "start_timestamp",
            "end_timestamp",
            "cell.*",
            "dwell_s",
            "fix_count",
        )
    )


def site_charging_capacity(dwells: DataFrame) -> DataFrame:
    """Compute total dwell time and peak occupancy per cell from ``dwell_sessions`` output.

    Sessions are split at midnight and converted to net arrivals per second. Occupancy then starts
    at zero for each cell and day, so the running sum can be partitioned by both, even for large depots.
    """
    dwells = materialize(dwells)
    start = col("start_timestamp")
    end = col("end_timestamp")
    day_start = col("day") * DAY_S
    events = array(
        struct(greatest(start, day_start).alias("second"), lit(1).alias("change")),
        struct(least(end, day_start + DAY_S).alias("second"), lit(-1).alias("change")),
    )
    cell_day_window = Window.partitionBy(*CELL_COLUMNS, "day").orderBy("second")
    occupancy = (
        dwells.withColumn("day", explode(sequence(epoch_day(start), epoch_day(end))))
        .select(*CELL_COLUMNS, "day", inline(events))
        .groupBy(*CELL_COLUMNS, "day", "second")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "present": F.sum("change").over(cell_day_window),
                "lasts_s": lead("second").over(cell_day_window) - col("second"),
            }
        )
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum(when(col("present") > 0, col("lasts_s")).otherwise(0)).alias(
                "occupied_s"
            ),
            F.max("present").alias("peak_vehicles"),
            min_by("second", struct(negative("present"), "second")).alias(
                "peak_timestamp"
            ),
        )
    )
    usage = dwells.groupBy(*CELL_COLUMNS).agg(
        count("*").alias("dwell_count"),
        count_distinct("vehicle_id").alias("distinct_vehicles"),
        F.sum("dwell_s").alias("total_dwell_s"),
    )
    return usage.join(occupancy, list(CELL_COLUMNS))


def parkings(positions: DataFrame) -> DataFrame:
    """Detect parking events: reporting gaps of at least four hours that end near where they began.

    ``positions`` holds tracked reports or the output of ``build_steps``. For the latter,
    ``driven_m`` is the distance driven since the vehicle's previous parking event.

    Such a gap cannot fit inside a four-hour bucket, so only the first and last fix of each bucket
    are needed. Both are computed with partial aggregation before the shuffle.
    """
    timestamp = col("vehicle_timestamp")
    leg_m = col("leg_m") if "leg_m" in positions.columns else lit(None).cast("double")
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("block")
    drift_m = distance_m(
        "last.latitude", "last.longitude", "next.latitude", "next.longitude"
    )
    return (
        positions.groupBy("vehicle_id", floor(timestamp / MIN_PARKING_S).alias("block"))
        .agg(
            F.min(struct(timestamp, *POSITION_COLUMNS)).alias("first"),
            F.min(struct(negative(timestamp).alias("age"), *POSITION_COLUMNS)).alias(
                "last"
            ),
            F.sum(coalesce(leg_m, lit(0.0))).alias("driven_m"),
        )
        .withColumns(
            {
                "next": lead("first").over(vehicle_window),
                "odometer_m": F.sum("driven_m").over(vehicle_window),
            }
        )
        .withColumns(
            {
                "parked_from": negative("last.age"),
                "parked_until": col("next.vehicle_timestamp"),
            }
        )
        .where(col("parked_until") - col("parked_from") >= MIN_PARKING_S)
        .where(drift_m <= MAX_PARKING_DRIFT_M)
        .select(
            "vehicle_id",
            "parked_from",
            "parked_until",
            "last.latitude",
            "last.longitude",
            (col("odometer_m") - lag("odometer_m", 1, 0.0).over(vehicle_window)).alias(
                "driven_m"
            ),
        )
    )


def off_duty_parking_sites(reports: DataFrame) -> DataFrame:
    """Aggregate off-duty parking per cell: event count, distinct vehicles, total and median duration."""
    parking_events = materialize(
        parkings(filter_tracked(reports)).select(
            geo_bin("latitude").alias("cluster_lat"),
            geo_bin("longitude").alias("cluster_lon"),
            "vehicle_id",
            (col("parked_until") - col("parked_from")).alias("parked_s"),
        )
    )
    duration_counts = parking_events.groupBy(*CELL_COLUMNS, "parked_s").count()
    medians = exact_percentiles(
        duration_counts, CELL_COLUMNS, "parked_s", {"median_parked_s": 50}, DAY_S
    )
    return (
        parking_events.groupBy(*CELL_COLUMNS)
        .agg(
            count("*").alias("parking_count"),
            count_distinct("vehicle_id").alias("distinct_vehicles"),
            F.sum("parked_s").alias("total_parked_s"),
        )
        .join(medians, list(CELL_COLUMNS))
    )
