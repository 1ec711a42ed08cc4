"""Tests for the query plan properties needed to scale to very large, skewed datasets."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
)

from fleetsite.operators.joins import BROADCAST_ROWS_SETTING, join_lookup
from fleetsite.operators.movement import derived_speeds, positions_by_day
from fleetsite.operators.quality import deduplicate_reports
from fleetsite.operators.reports import annotate
from fleetsite.operators.skew import split_hot_keys
from fleetsite.plans import dashboard, grid, learning, movement, quality, viability
from fleetsite.plans.statements import build_statement
from fleetsite.workspace import stage
from tests.builders import DAY, MONDAY, frame, make_report
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query", [viability.score_report_history, grid.site_grid_exposure]
)
def test_results_match_sql_when_lookups_are_too_large_to_broadcast(
    spark, awkward_dir, no_room_to_broadcast, query
):
    assert_same_rows(
        query(spark, awkward_dir), run_sql(build_statement(query.__name__), awkward_dir)
    )


def test_predictions_are_unchanged_when_model_is_too_large_to_broadcast(
    spark, awkward_dir, request
):
    broadcast_result = learning.learn_stop_status(spark, awkward_dir).toArrow()
    request.getfixturevalue("no_room_to_broadcast")
    assert_same_rows(learning.learn_stop_status(spark, awkward_dir), broadcast_result)


@pytest.mark.parametrize("known", [True, False])
def test_hot_join_key_is_spread_across_partitions(spark, no_room_to_broadcast, known):
    df = spark.range(80_000, numPartitions=16).selectExpr(
        "IF(id % 2 = 1, id, NULL) AS key"
    )
    lookup = df.where(lit(known) | isnotnull("key")).groupBy("key").count()
    joined = join_lookup(df, stage(lookup), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    hot_df = joined.where(
        isnull("key") & col("count").eqNullSafe(40_000 if known else None)
    )
    rows_per_partition = [
        row[1] for row in hot_df.groupBy("task").agg(count("*")).collect()
    ]
    assert sum(rows_per_partition) == 40_000
    assert max(rows_per_partition) <= 20_000


# The sample has about 2,200 cells and 10,500 cell-hours, so only the cells fit the lower broadcast threshold.
@pytest.mark.parametrize("broadcast_rows", [5_000, 50_000])
def test_scoring_does_not_shuffle_or_sort_reports(
    spark, sample_dir, plan_of, broadcast_rows
):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, broadcast_rows)
    scored = viability.score_report_history(session, sample_dir)
    plan = plan_of(scored)
    assert_same_rows(
        scored, run_sql(build_statement("score_report_history"), sample_dir)
    )
    assert "BroadcastHashJoin" in plan
    for node in ("hashpartitioning", "SinglePartition", "Window", "Sort", "NestedLoop"):
        assert node not in plan


def test_lookup_too_large_to_hash_uses_spillable_join(
    spark, no_room_to_broadcast, plan_of
):
    df = spark.range(10)
    lookup = replace(stage(df.withColumn("value", col("id"))), rows=10**12)
    assert "ShuffledHashJoin" not in plan_of(join_lookup(df, lookup, ["id"]))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(dashboard.map_zoom_levels(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)" in plan
    assert (
        "ReadSchema: struct<latitude:double,longitude:double,speed_mps:double,vehicle_id:string>"
        in plan
    )


@pytest.mark.parametrize(
    "query", [dashboard.top_sites_by_hour, dashboard.route_bottlenecks]
)
def test_rankings_apply_partial_limit_before_shuffle(spark, sample_dir, plan_of, query):
    limits = [
        line
        for line in plan_of(query(spark, sample_dir)).splitlines()
        if "WindowGroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in limits)


@pytest.mark.parametrize(
    "query", [movement.derived_speeds, movement.area_flows, movement.dwell_sessions]
)
def test_position_windows_are_partitioned_by_day_or_block(
    spark, sample_dir, plan_of, query
):
    windows = [
        line
        for line in plan_of(query(spark, sample_dir)).splitlines()
        if "- Window [" in line
    ]
    window_specs = [line.rsplit("], [", 2)[1:] for line in windows]
    partition_specs = [
        partitioning
        for partitioning, order in window_specs
        if "vehicle_timestamp" in order
    ]
    assert partition_specs
    assert all(
        "day#" in partitioning or "_block#" in partitioning
        for partitioning in partition_specs
    )


def make_skewed_reports(spark, hot_reports, copies):
    """Build raw reports with ``hot_reports`` repeated ``copies`` times, plus 300,000 unique reports."""
    ids_df = spark.range(300_000, numPartitions=4)
    duplicates_df = ids_df.where(col("id") < copies).crossJoin(
        broadcast(frame(spark, "vehicle_reports", hot_reports))
    )
    unique_df = ids_df.crossJoin(
        broadcast(frame(spark, "vehicle_reports", [make_report()]))
    ).withColumns(
        {
            "vehicle_id": (col("id") % 100).cast("string"),
            "vehicle_timestamp": MONDAY - DAY + col("id"),
        }
    )
    return duplicates_df.union(unique_df).drop("id")


def test_split_isolates_all_rows_of_hot_keys(spark):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    regular_df, hot_df = split_hot_keys(df, ["key"], 1_000, identity=["id"])
    assert_same_rows(hot_df.groupBy("key").count(), [(-1, 10_000)])
    assert_same_rows(
        regular_df.agg(count("*"), count("key"), F.min("key")), [(20_000, 10_000, 1)]
    )


@pytest.mark.parametrize(("copies", "sizes"), [(1, [3_000, 0]), (3, [0, 3_000])])
def test_all_rows_are_treated_as_hot_when_most_are_duplicates(spark, copies, sizes):
    df = spark.range(3_000).selectExpr(f"id DIV {copies} AS key")
    assert [
        part.count() for part in split_hot_keys(df, ["key"], 1_000, identity=["key"])
    ] == sizes


def test_positions_are_shuffled_once_to_derive_speeds(
    spark, sample_dir, no_room_to_broadcast, plan_of
):
    speeds = movement.derived_speeds(spark, sample_dir)
    speeds.collect()
    final_plan = plan_of(speeds).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
    assert final_plan.partition("FileScan")[0].count("Exchange hashpartitioning") == 1


def test_skewed_vehicle_day_is_pre_aggregated(spark):
    hot_reports = [
        make_report("0", MONDAY + second, (latitude, -6.26))
        for second in (0, 60, DAY - 1)
        for latitude in (53.36, 53.34)
    ]
    skewed_df, baseline_df = (
        annotate(make_skewed_reports(spark, hot_reports, copies))
        for copies in (30_000, 1)
    )
    # The hot reports add only two new timestamps; the vehicle already reports the third.
    assert positions_by_day(skewed_df).count() == 300_002
    assert_same_rows(
        *(
            derived_speeds(df).where("vehicle_id = '0'")
            for df in (skewed_df, baseline_df)
        )
    )


def test_deduplication_skips_partial_aggregation_with_few_duplicates(
    spark, sample_dir, plan_of
):
    _, before_shuffle = plan_of(quality.deduplicate_reports(spark, sample_dir)).split(
        "Exchange"
    )
    assert "Aggregate" not in before_shuffle
    assert "entity_id" not in before_shuffle


def test_deduplication_uses_partial_aggregation_with_many_duplicates(spark, plan_of):
    hot_reports = [
        make_report("0", 0, (None, 1.0), feed_timestamp=5),
        make_report("0", 0, (2.0, 1.0), feed_timestamp=7),
    ]
    deduplicated = deduplicate_reports(make_skewed_reports(spark, hot_reports, 20_000))
    assert (
        "partial_count"
        in plan_of(deduplicated).partition("ENSURE_REQUIREMENTS")[2].splitlines()[1]
    )
    assert_same_rows(
        deduplicated.where("copy_count > 1"),
        [("0", 0, 5, None, 1.0, 5.0, 40_000, 7, True)],
    )
    assert deduplicated.count() == 300_001
