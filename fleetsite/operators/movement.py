"""Vehicle movement metrics derived from consecutive positions.

A *fix* is a vehicle's deduplicated position at a given second. A *leg* connects two consecutive
fixes whose time gap and implied speed are plausible for driving.

A shared placeholder ID can cause heavy skew, so no window is partitioned over all of a vehicle's
reports. Hot vehicle-day keys are deduplicated to fixes first, which leaves at most 86,400 rows per
vehicle and day, and windows run over one day or over one summary row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    regexp_extract,
    sequence,
    struct,
    substring,
    unix_seconds,
    when,
)

from fleetsite.functions.epochs import DAY_S, epoch_day, parse_utc, utc_date
from fleetsite.functions.geo import AREA_PLACES, POSITION_COLUMNS, distance_m, geo_bin
from fleetsite.functions.numeric import floor_to
from fleetsite.functions.speed import KMH_PER_MPS
from fleetsite.operators.ordering import with_adjacent_row
from fleetsite.operators.reports import filter_tracked
from fleetsite.operators.skew import split_hot_keys
from fleetsite.workspace import materialize

MAX_GAP_S = 300
MAX_SPEED_KMH = 130


def deduplicate_fixes(
    reports: DataFrame, carry: Sequence[str] = (), by_day: bool = False
) -> DataFrame:
    """Keep one position per vehicle and second, choosing the lowest latitude, then longitude.

    Set ``by_day`` for input partitioned as in ``positions_by_day``; this keeps ``day`` and needs only a sort.
    """
    if by_day:
        dedup_window = vehicle_day_window().orderBy(
            "vehicle_timestamp", *POSITION_COLUMNS, *carry
        )
        return (
            filter_tracked(reports)
            .withColumn("_earlier", lag("vehicle_timestamp").over(dedup_window))
            .where("vehicle_timestamp IS DISTINCT FROM _earlier")
            .select("vehicle_id", "day", "vehicle_timestamp", *POSITION_COLUMNS, *carry)
        )
    return (
        filter_tracked(reports)
        .groupBy("vehicle_id", "vehicle_timestamp")
        .agg(F.min(struct(*POSITION_COLUMNS, *carry)).alias("fix"))
        .select("vehicle_id", "vehicle_timestamp", "fix.*")
    )


def vehicle_day_window() -> WindowSpec:
    """Return a window partitioned by vehicle and ``day``, ordered by timestamp."""
    return Window.partitionBy("vehicle_id", "day").orderBy("vehicle_timestamp")


def build_steps(vehicle_fixes: DataFrame) -> DataFrame:
    """Add ``day``, the ``previous`` fix and ``leg_m``, which is null unless the two fixes form a leg.

    The last minutes of each day are replicated into the next, so legs that cross midnight need no join.
    As a result, ``previous`` may be null when that fix is too old to start a leg.
    """
    fix_day = epoch_day("vehicle_timestamp")
    days = sequence(fix_day, epoch_day(col("vehicle_timestamp") + MAX_GAP_S))
    fix_pairs = (
        vehicle_fixes.withColumn("day", explode(days))
        .withColumn(
            "previous",
            lag(struct("vehicle_timestamp", *POSITION_COLUMNS)).over(
                vehicle_day_window()
            ),
        )
        .where(col("day") == fix_day)
    )
    is_leg = col("derived_kmh") <= MAX_SPEED_KMH
    return _with_movement_metrics(fix_pairs).withColumn(
        "leg_m", when(is_leg, col("distance_m"))
    )


def build_legs(reports: DataFrame) -> DataFrame:
    """Return the rows from ``build_steps`` that end a leg."""
    return build_steps(deduplicate_fixes(reports)).where(
        col("derived_kmh") <= MAX_SPEED_KMH
    )


def _with_movement_metrics(fix_pairs: DataFrame) -> DataFrame:
    speed = col("distance_m") / col("gap_s") * KMH_PER_MPS
    return fix_pairs.withColumns(
        {
            "gap_s": col("vehicle_timestamp") - col("previous.vehicle_timestamp"),
            "distance_m": distance_m(
                "previous.latitude", "previous.longitude", *POSITION_COLUMNS
            ),
        }
    ).withColumn("derived_kmh", when(col("gap_s") <= MAX_GAP_S, speed))


def positions_by_day(reports: DataFrame) -> DataFrame:
    """Return tracked positions with a ``day`` column, repartitioned by vehicle and day.

    ``deduplicate_fixes`` and downstream windows reuse this shuffle. It has no partial aggregation, so
    vehicle-days with more reports than seconds are deduplicated first to avoid a skewed task.
    """
    fix_key = ["vehicle_id", "vehicle_timestamp"]
    regular_df, hot_df = split_hot_keys(
        reports, ["vehicle_id", "report_date"], DAY_S, identity=fix_key
    )
    positions = (
        filter_tracked(regular_df)
        .select(*fix_key, *POSITION_COLUMNS)
        .unionByName(deduplicate_fixes(hot_df))
    )
    # Make day non-nullable; otherwise ``with_adjacent_row`` would derive a new key and shuffle again.
    day = coalesce(epoch_day("vehicle_timestamp"), lit(0))
    return positions.repartition("vehicle_id", day).withColumns(
        {"day": day, "is_located": lit(True), "is_timed": lit(True)}
    )


def consecutive_fixes(reports: DataFrame) -> DataFrame:
    """Pair each fix with the ``previous`` one, regardless of age, and add the time gap, distance and speed."""
    fixes = deduplicate_fixes(positions_by_day(reports), by_day=True)
    pairs = with_adjacent_row(
        fixes,
        ["vehicle_id"],
        ["vehicle_timestamp"],
        col("day"),
        "previous",
        POSITION_COLUMNS,
    )
    return _with_movement_metrics(pairs.drop("day"))


def derived_speeds(reports: DataFrame) -> DataFrame:
    """Compute the time gap, distance and speed since the previous fix, and flag implausible jumps."""
    is_jump = coalesce(col("derived_kmh") > MAX_SPEED_KMH, lit(False))
    return consecutive_fixes(reports).withColumn("is_jump", is_jump).drop("previous")


def vehicle_daily_distance(reports: DataFrame) -> DataFrame:
    """Sum tracked distance and duration per vehicle and UTC day, assigning each leg to the day it ends."""
    return (
        build_legs(reports)
        .groupBy("vehicle_id", "day")
        .agg(
            count("*").alias("leg_count"),
            (F.sum("distance_m") / 1000).alias("distance_km"),
            F.sum("gap_s").alias("tracked_s"),
        )
        .withColumn("day", utc_date(col("day") * DAY_S))
        .withColumnRenamed("day", "travel_date")
    )


def area_flows(reports: DataFrame) -> DataFrame:
    """Aggregate origin-destination flows between different areas: legs, vehicles and mean travel time."""
    endpoint_cols = {
        "from_lat": "previous.latitude",
        "from_lon": "previous.longitude",
        "to_lat": "latitude",
        "to_lon": "longitude",
    }
    return (
        build_legs(reports)
        .withColumns(
            {
                name: geo_bin(source, AREA_PLACES)
                for name, source in endpoint_cols.items()
            }
        )
        .where("from_lat != to_lat OR from_lon != to_lon")
        .groupBy(*endpoint_cols)
        .agg(
            count("*").alias("leg_count"),
            count_distinct("vehicle_id").alias("distinct_vehicles"),
            avg("gap_s").alias("mean_seconds"),
        )
    )


def trip_layovers(reports: DataFrame) -> DataFrame:
    """Return each trip with the layover until the vehicle's next trip (negative if they overlap)."""
    trip_key = ["vehicle_id", "start_date", "trip_id"]
    is_valid_time = col("start_time_raw").rlike(r"\A\d\d:[0-5]\d:[0-5]\d\z")
    trips = materialize(
        reports.where("is_timed")
        .dropna(subset=trip_key)
        .groupBy(*trip_key)
        .agg(
            F.min("route_id").alias("route_id"),
            F.min("vehicle_timestamp").alias("first_timestamp"),
            F.max("vehicle_timestamp").alias("last_timestamp"),
            count_distinct("vehicle_timestamp").alias("time_count"),
            F.min(when(is_valid_time, col("start_time_raw"))).alias("planned_start"),
        )
        .withColumn("planned_start", _service_epoch("start_date", "planned_start"))
    )
    return (
        with_adjacent_row(
            trips,
            keys=["vehicle_id"],
            order=["first_timestamp", "start_date", "trip_id"],
            # Use one-minute blocks, since a placeholder ID can have a very large number of trips per day.
            block=floor_to("first_timestamp", 60),
            name="next",
            following=True,
        )
        .withColumn("layover_s", col("next.first_timestamp") - col("last_timestamp"))
        .drop("next")
    )


def _service_epoch(date_col: str, time_col: str) -> Column:
    """Convert a service date and scheduled time to epoch seconds. Hours exceed 23 for trips after midnight."""
    date_str = regexp_extract(date_col, r"\A\d{8}\z", 0)
    hours, minutes, seconds = (
        substring(time_col, pos, 2).cast("long") for pos in (1, 4, 7)
    )
    return (
        unix_seconds(parse_utc(date_str, "yyyyMMdd"))
        + hours * 3600
        + minutes * 60
        + seconds
    )
