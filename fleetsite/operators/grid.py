"""Parse power-grid demand and align it with potential vehicle charging times."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    negative,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    try_variant_get,
    unix_seconds,
    when,
)

from fleetsite.functions.documents import extract_array, with_variant
from fleetsite.functions.epochs import (
    DAY_S,
    HOUR_S,
    QUARTER_HOUR_S,
    epoch_day,
    hour_of_day,
)
from fleetsite.functions.geo import CELL_COLUMNS
from fleetsite.functions.numeric import floor_to, is_finite, round_half_away
from fleetsite.functions.speed import is_standing
from fleetsite.operators.joins import broadcast_limit, join_lookup
from fleetsite.operators.reports import filter_located_and_timed, filter_tracked
from fleetsite.operators.stays import parkings
from fleetsite.sources.polls import was_served
from fleetsite.workspace import stage

REVISIONS_SCHEMA = (
    "reading_timestamp BIGINT, demand_mw DOUBLE, reading_count BIGINT, "
    "origin STRUCT<captured_at TIMESTAMP_NTZ, poll_id BIGINT, place INT>"
)

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


@dataclass(frozen=True)
class ReadingPaths:
    """JSON paths to a response's array of readings and to each reading's time and demand fields."""

    rows: str = "$.rows"
    time: str = "$.time"
    demand: str = "$.demand_mw"


def demand_readings(
    grid_polls: DataFrame, paths: ReadingPaths = ReadingPaths()
) -> DataFrame:
    """Parse valid readings from successful responses. The greatest ``origin`` is the most recent."""
    time, demand = col("time"), col("demand")
    parsed = struct(
        when(
            time.rlike(_TIMESTAMP_PATTERN), unix_seconds(time.try_cast("timestamp"))
        ).alias("reading_timestamp"),
        when(demand.rlike(_NUMBER_PATTERN), demand.try_cast("double")).alias(
            "demand_mw"
        ),
    )
    return (
        with_variant(grid_polls.where(was_served()), "body", "value")
        .select(
            "*",
            posexplode(extract_array("value", paths.rows)).alias("place", "reading"),
        )
        .withColumn("time", try_variant_get("reading", paths.time, "string"))
        .withColumn("demand", try_variant_get("reading", paths.demand, "string"))
        # Use a generator to parse the fields once; a projection would be re-evaluated in the filter below.
        .select(
            struct("captured_at", "poll_id", "place").alias("origin"),
            inline(array(parsed)),
        )
        .where(isnotnull("reading_timestamp") & is_finite("demand_mw"))
        .withColumn("reading_count", lit(1).cast("long"))
    )


def demand_revisions(readings: DataFrame) -> DataFrame:
    """Aggregate by timestamp and value. Reapply to the output plus new readings to merge incrementally."""
    return readings.groupBy("reading_timestamp", "demand_mw").agg(
        F.sum("reading_count").alias("reading_count"), F.max("origin").alias("origin")
    )


def demand_series(revisions: DataFrame) -> DataFrame:
    """Return the latest value per timestamp, with counts of readings and distinct values."""
    return revisions.groupBy("reading_timestamp").agg(
        max_by("demand_mw", "origin").alias("demand_mw"),
        F.max("origin")["poll_id"].alias("poll_id"),
        F.sum("reading_count").alias("reading_count"),
        count("*").alias("value_count"),
    )


def latest_demand(readings: DataFrame) -> DataFrame:
    """Compute only the timestamp and value columns of ``demand_series``, directly from readings."""
    return readings.groupBy("reading_timestamp").agg(
        max_by("demand_mw", "origin").alias("demand_mw")
    )


def grid_fleet_hourly_profile(reports: DataFrame, demand: DataFrame) -> DataFrame:
    """Aggregate fleet activity and grid demand for each of the 24 hours of the day."""
    fleet = (
        reports.where("is_timed AND vehicle_id IS NOT NULL")
        .groupBy("hour_of_day")
        .agg(
            count("*").alias("total_active_vehicles"),
            count_if(is_standing()).alias("standing_reports"),
        )
    )
    grid = demand.groupBy(
        hour_of_day(pmod("reading_timestamp", lit(DAY_S))).alias("hour_of_day")
    ).agg(
        count("*").alias("reading_count"),
        avg("demand_mw").alias("mean_demand_mw"),
        F.max("demand_mw").alias("peak_demand_mw"),
    )
    hours = reports.sparkSession.range(24, numPartitions=1)
    profile = stage(
        hours.select(col("id").cast("int").alias("hour_of_day"))
        .join(broadcast(fleet), "hour_of_day", "left")
        .join(broadcast(grid), "hour_of_day", "left")
        .fillna(0, ["total_active_vehicles", "standing_reports", "reading_count"]),
        highest=F.max("mean_demand_mw"),
    )
    max_mean_demand = lit(profile.metrics["highest"]).cast("double")
    return profile.frame.withColumn(
        "relative_demand", try_divide("mean_demand_mw", max_mean_demand)
    )


def fleet_grid_timeline(reports: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate fleet activity and grid demand per 15-minute slot, from two tables or two streams.

    The full outer join is implemented as one aggregation over a union. In streaming mode it needs no
    watermark, accepts arbitrarily late revisions, and keeps one state row per slot.
    """
    has_vehicle_id = isnotnull("vehicle_id")
    fleet = reports.where("is_timed").select(
        floor_to("vehicle_timestamp", QUARTER_HOUR_S).alias("slot_start"),
        has_vehicle_id.alias("is_active"),
        (has_vehicle_id & is_standing()).alias("is_standing"),
    )
    grid = readings.select(
        floor_to("reading_timestamp", QUARTER_HOUR_S).alias("slot_start"),
        struct(negative("reading_timestamp").alias("earliest"), "origin").alias(
            "precedence"
        ),
        "demand_mw",
    )
    return (
        fleet.unionByName(grid, allowMissingColumns=True)
        .groupBy("slot_start")
        .agg(
            count_if("is_active").alias("total_active_vehicles"),
            count_if("is_standing").alias("standing_reports"),
            max_by("demand_mw", "precedence").alias("demand_mw"),
        )
    )


def site_grid_exposure(
    reports: DataFrame, demand: DataFrame, max_age_s: int = HOUR_S
) -> DataFrame:
    """Aggregate grid demand per cell over the times when vehicles are stationary there.

    An as-of join matches each report to the latest reading at most ``max_age_s`` old. Each reading is
    exploded into every 15-minute slot in which it may be valid, and expires at the next reading.
    """
    valid_from = col("reading_timestamp")
    slots = sequence(
        floor(valid_from / QUARTER_HOUR_S),
        floor((valid_from + max_age_s) / QUARTER_HOUR_S),
    )
    next_reading_ts = lead(valid_from).over(
        Window.partitionBy("slot").orderBy(valid_from)
    )
    intervals = stage(
        demand.select(valid_from, "demand_mw", explode(slots).alias("slot"))
        .withColumn("until", least(next_reading_ts - 1, valid_from + max_age_s))
        .where(col("until") >= col("slot") * QUARTER_HOUR_S)
    )

    ts = col("vehicle_timestamp")
    weight = col("copies")
    standing = (
        filter_located_and_timed(reports).where(is_standing()).select(*CELL_COLUMNS, ts)
    )
    as_of_condition = (floor(ts / QUARTER_HOUR_S) == col("slot")) & ts.between(
        valid_from, col("until")
    )
    if intervals.rows <= broadcast_limit(intervals):
        events = standing.withColumn("copies", lit(1))
        readings = broadcast(intervals.frame)
    else:
        events = standing.groupBy(*CELL_COLUMNS, ts).agg(count("*").alias("copies"))
        readings = intervals.frame
    matched_count = F.sum(when(isnotnull("demand_mw"), weight).otherwise(0))
    return (
        events.join(readings, as_of_condition, "left")
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum(weight).alias("standing_reports"),
            matched_count.alias("matched_reports"),
            try_divide(F.sum(col("demand_mw") * weight), matched_count).alias(
                "mean_demand_mw"
            ),
            F.max("demand_mw").alias("peak_demand_mw"),
        )
    )


def offpeak_charging_windows(
    reports: DataFrame, demand: DataFrame, num_slots: int = 8
) -> DataFrame:
    """Find the lowest-demand, fully metered window of ``num_slots`` 15-minute slots per parking session.

    Windows are sorted once per day by ascending demand. Each session picks the first that fits on
    each day it spans, which avoids a range join between sessions and windows.
    """
    window_s = num_slots * QUARTER_HOUR_S
    reading_ts = col("reading_timestamp")
    window_starts = sequence(
        reading_ts - window_s + QUARTER_HOUR_S, reading_ts, lit(QUARTER_HOUR_S)
    )
    window = struct(
        round_half_away("mean_demand_mw", 6).alias("cost"),
        "window_start",
        "mean_demand_mw",
    )
    daily_windows = stage(
        demand.select(explode(window_starts).alias("window_start"), "demand_mw")
        .groupBy("window_start")
        .agg(avg("demand_mw").alias("mean_demand_mw"), count("*").alias("metered"))
        .where(col("metered") == num_slots)
        .groupBy(epoch_day("window_start").alias("day"))
        .agg(sort_array(collect_list(window)).alias("windows")),
        entries=F.sum(size("windows")),
    )
    earliest_start = col("parked_from")
    latest_start = col("latest_start")
    day = col("day")
    candidates = F.filter(
        "windows", lambda w: w["window_start"].between(earliest_start, latest_start)
    )
    is_full_day = (day > epoch_day(earliest_start)) & (day < epoch_day(latest_start))
    session_keys = ["vehicle_id", "parked_from", "parked_until"]
    parked_days = (
        parkings(filter_tracked(reports))
        .withColumn("latest_start", col("parked_until") - window_s)
        .withColumn(
            "day", explode(sequence(epoch_day(earliest_start), epoch_day(latest_start)))
        )
    )
    return (
        join_lookup(
            parked_days,
            replace(daily_windows, rows=daily_windows.metrics["entries"] or 0),
            ["day"],
        )
        .select(
            *session_keys,
            when(is_full_day, get("windows", 0))
            .otherwise(get(candidates, 0))
            .alias("best"),
        )
        .groupBy(*session_keys)
        .agg(F.min("best").alias("best"))
        .select(*session_keys, "best.window_start", "best.mean_demand_mw")
    )
