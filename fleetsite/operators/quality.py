"""Data quality metrics for feed completeness, latency and reliability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    create_map,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    map_keys,
    map_values,
    posexplode_outer,
    schema_of_variant,
    size,
    sort_array,
    struct,
    trim,
    try_element_at,
    try_variant_get,
    when,
)

from fleetsite.functions.documents import with_variant
from fleetsite.functions.epochs import DAY_S, epoch_day, is_plausible_epoch
from fleetsite.functions.geo import POSITION_COLUMNS
from fleetsite.functions.scores import TRUST_RULES, TrustRule
from fleetsite.functions.speed import has_plausible_speed
from fleetsite.operators.ordering import exact_percentiles, value_counts
from fleetsite.operators.skew import split_hot_keys
from fleetsite.workspace import stage

POLL_INTERVAL_S = 65
LATE_AFTER_S = 600
VALID = "valid"

# Nesting levels flattened per pass over the documents. A vehicle feed has five levels below its root.
_LEVELS_PER_PASS = 5
# One task can easily handle this many duplicates of a report. A tracker with a stopped clock can send far more.
_MAX_SHUFFLED_DUPLICATES = 10_000


def trust_rule_breakdown(
    reports: DataFrame, rules: Sequence[TrustRule] = TRUST_RULES
) -> DataFrame:
    """Count reports by feed date and combination of trust rule violations."""
    violation_flags = [rule.fires().alias(rule.name) for rule in rules]
    day_total = F.sum("report_count").over(Window.partitionBy("feed_date"))
    return (
        reports.groupBy("feed_date", *violation_flags, "trust_score")
        .agg(F.count("*").alias("report_count"))
        .withColumn("share", col("report_count") / day_total)
    )


def vehicle_trust_scorecard(
    reports: DataFrame, rules: Sequence[TrustRule] = TRUST_RULES
) -> DataFrame:
    """Return each vehicle's violation counts by rule, mean trust score and number of repeated timestamps."""
    stale_count = F.count("vehicle_timestamp") - count_distinct("vehicle_timestamp")
    return reports.groupBy("vehicle_id").agg(
        F.count("*").alias("report_count"),
        *[count_if(rule.fires()).alias(f"{rule.name}_count") for rule in rules],
        avg("trust_score").alias("mean_trust"),
        count_if(_lacks_position()).alias("no_position_count"),
        stale_count.alias("stale_count"),
    )


def verdict() -> Column:
    """Return the first validation failure of an annotated report, or ``valid`` if there is none."""
    return (
        when(coalesce(trim("vehicle_id"), lit("")) == "", "no_vehicle_id")
        .when(_lacks_position(), "no_position")
        .when((col("latitude") == 0) | (col("longitude") == 0), "zero_coordinate")
        .when(~col("is_located"), "out_of_range")
        .when(~col("is_timed").eqNullSafe(True), "bad_time")
        .when(~has_plausible_speed(), "bad_speed")
        .otherwise(VALID)
    )


def _lacks_position() -> Column:
    return isnull("latitude") | isnull("longitude")


def deduplicate_reports(raw_reports: DataFrame) -> DataFrame:
    """Keep the earliest published report per vehicle and timestamp, with statistics on its duplicates.

    A partial aggregate is three times as wide as a report, so only heavily duplicated reports are
    aggregated before the shuffle.
    """
    key_cols = ["vehicle_id", "vehicle_timestamp"]
    value_cols = ["feed_timestamp", *POSITION_COLUMNS, "speed_mps"]
    nulls_last = [
        key for name in value_cols for key in (isnull(name).alias(f"no_{name}"), name)
    ]
    position = struct(*POSITION_COLUMNS)

    def aggregate_duplicates(reports: DataFrame) -> DataFrame:
        return reports.groupBy(*key_cols).agg(
            *[F.min(struct(*nulls_last))[name].alias(name) for name in value_cols],
            F.count("*").alias("copy_count"),
            F.max("feed_timestamp").alias("last_feed_timestamp"),
            (F.min(position) != F.max(position)).alias("positions_differ"),
        )

    keyed_df = raw_reports.select(*key_cols, *value_cols).where(
        "vehicle_id IS NOT NULL AND vehicle_timestamp IS NOT NULL"
    )
    regular_df, skewed_df = split_hot_keys(
        keyed_df, key_cols, _MAX_SHUFFLED_DUPLICATES, identity=key_cols
    )
    return aggregate_duplicates(regular_df.repartition(*key_cols)).union(
        aggregate_duplicates(skewed_df)
    )


def feed_coverage_gaps(
    raw_reports: DataFrame,
    interval_s: int = POLL_INTERVAL_S,
    tolerated_intervals: int = 3,
) -> DataFrame:
    """Find gaps between consecutive snapshots that exceed ``tolerated_intervals`` polling intervals.

    The window is partitioned by day. Gaps across days are derived from one row per day, at most a century's worth.
    """
    snapshots = (
        raw_reports.where(is_plausible_epoch("feed_timestamp"))
        .groupBy(col("feed_timestamp").alias("time"))
        .agg(F.count("*").alias("reports"))
        .select(
            epoch_day("time").alias("day"), struct("time", "reports").alias("after")
        )
    )
    day_window = Window.partitionBy("day").orderBy("after.time")
    same_day_pairs = snapshots.select(
        F.lag("after").over(day_window).alias("before"), "after"
    )
    cross_day_pairs = (
        snapshots.groupBy("day")
        .agg(F.min("after").alias("first"), F.max("after").alias("last"))
        .agg(sort_array(collect_list(struct("first", "last"))).alias("days"))
        .select(inline(arrays_zip("days.last", F.slice("days.first", 2, size("days")))))
    )
    gap_s = col("after.time") - col("before.time")
    gaps = same_day_pairs.union(cross_day_pairs).where(
        gap_s > interval_s * tolerated_intervals
    )
    return gaps.select(
        col("before.time").alias("gap_start"),
        col("after.time").alias("gap_end"),
        gap_s.alias("gap_s"),
        (floor(gap_s / interval_s) - 1).alias("missed_polls"),
        col("before.reports").alias("reports_before"),
        col("after.reports").alias("reports_after"),
    )


def report_latency_daily(
    reports: DataFrame, late_after_s: int = LATE_AFTER_S
) -> DataFrame:
    """Summarise the lag between vehicle and feed timestamps per feed date, with exact percentiles."""
    lag, count = col("lag_s"), col("count")
    lag_counts = value_counts(
        reports.where(col("is_timed") & is_plausible_epoch("feed_timestamp")),
        "feed_date",
        (col("feed_timestamp") - col("vehicle_timestamp")).alias("lag_s"),
    )
    percentiles = {"median_lag_s": 50, "p95_lag_s": 95}
    return (
        lag_counts.groupBy("feed_date")
        .agg(
            F.sum(count).alias("report_count"),
            F.sum(when(lag < 0, count).otherwise(0)).alias("future_count"),
            F.sum(when(lag > late_after_s, count).otherwise(0)).alias("late_count"),
            F.max(lag).alias("max_lag_s"),
        )
        .join(
            exact_percentiles(lag_counts, ["feed_date"], "lag_s", percentiles, DAY_S),
            "feed_date",
        )
        .select(
            "feed_date",
            "report_count",
            "future_count",
            "late_count",
            *percentiles,
            "max_lag_s",
        )
    )


def feed_field_census(files: DataFrame) -> DataFrame:
    """Profile the field paths and JSON types in the snapshots, with the first and last file containing each.

    No schema is assumed. Documents are flattened level by level in the JVM and aggregated to counts per
    file before the shuffle. Passes repeat until no nested values remain, so any depth is supported.
    For duplicate object keys the last value is used, as everywhere in this library.
    """
    value = col("value")
    documents = with_variant(
        files.where(col("file_name").endswith(".json")), "body", "value"
    )
    pending = documents.select(
        "file_name", explode(_members(value)).alias("field_path", "value")
    )
    counts = None
    while True:
        for _ in range(_LEVELS_PER_PASS):
            pending = _flatten_one_level(pending)
        pass_counts = stage(
            pending.withColumn("json_kind", _scalar_kind(value))
            .groupBy("file_name", "field_path", "json_kind")
            .agg(
                F.count("*").alias("values"),
                collect_list(when(isnull("json_kind"), value)).alias("nested"),
            ),
            deeper=count_if(isnull("json_kind")),
        )
        counts = counts.union(pass_counts.frame) if counts else pass_counts.frame
        if not pass_counts.metrics["deeper"]:
            break
        pending = pass_counts.frame.select(
            "file_name", "field_path", explode("nested").alias("value")
        )
    return (
        counts.where(isnotnull("json_kind"))
        .groupBy("field_path", "json_kind")
        .agg(
            F.sum("values").alias("value_count"),
            count_distinct("file_name").alias("file_count"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
    )


def _members(value: Column) -> Column:
    return try_variant_get(value, "$", "MAP<STRING, VARIANT>")


def _flatten_one_level(df: DataFrame) -> DataFrame:
    """Explode objects into their members and arrays into their elements, leaving scalars unchanged."""
    value, members = col("value"), col("members")
    children = coalesce(
        map_values(members), try_variant_get(value, "$", "ARRAY<VARIANT>"), array(value)
    )
    return (
        df.withColumn("members", _members(value))
        .select(
            "file_name",
            "field_path",
            map_keys(members).alias("names"),
            children.alias("parts"),
        )
        .select(
            "file_name",
            "field_path",
            "names",
            posexplode_outer("parts").alias("place", "value"),
        )
        .where(isnotnull("place"))
        .select(
            "file_name",
            concat_ws(".", "field_path", get("names", "place")).alias("field_path"),
            "value",
        )
    )


def _scalar_kind(value: Column) -> Column:
    """Return a scalar variant's JSON type (string, number, boolean or null), or SQL null for an object or array."""
    json_types = {
        "STR": "string",
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
        "BOO": "boolean",
        "VOI": "null",
    }
    type_lookup = create_map(
        *[lit(item) for pair in json_types.items() for item in pair]
    )
    return try_element_at(type_lookup, left(schema_of_variant(value), lit(3)))
