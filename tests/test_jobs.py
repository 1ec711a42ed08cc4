"""Tests for the output and rerun behaviour of batch jobs and the CLI."""

from __future__ import annotations

import json
import os

import pytest

from fleetsite import cli
from fleetsite.jobs import housekeeping, incremental
from fleetsite.operators.grid import ReadingPaths
from fleetsite.plans.catalogue import all_queries
from fleetsite.sinks.files import write_raw_snapshots
from fleetsite.sinks.versioned import LoadId, VersionedTable
from fleetsite.sources.files import read_files
from fleetsite.sources.tables import read_table
from tests.builders import (
    DAY,
    MONDAY,
    make_annotated_reports,
    file_name,
    frame,
    make_grid_poll,
    make_report,
    snapshot,
    make_vehicle_poll,
)
from tests.compare import assert_same_rows


@pytest.fixture
def raw(tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / file_name(MONDAY)).write_text(
        json.dumps(snapshot(make_report(), make_report(), make_report(at=(54.0, -7.0))))
    )
    # Simulate a truncated download.
    (folder / "broken.json").write_text('{"entity": [{"id": "V1"}')
    return folder


def test_merge_counts_late_files_exactly_once_after_failure(
    spark, raw, tmp_path, monkeypatch
):
    def merge_and_count():
        incremental.merge_new_snapshots(spark, str(raw), str(tmp_path))
        totals = incremental.read_snapshot_totals(spark, str(tmp_path))
        return sum(row.report_count for row in totals.collect())

    assert merge_and_count() == 3
    late_file = raw / file_name(MONDAY - 90 * DAY)
    late_file.write_text(json.dumps(snapshot(make_report(), {"entity_id": "bare"})))
    os.utime(late_file, (0, MONDAY - 90 * DAY))

    original_replace = VersionedTable.replace

    def replace_then_fail(*args):
        original_replace(*args)
        raise ConnectionError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(VersionedTable, "replace", replace_then_fail)
        merge_and_count()
    assert [merge_and_count(), merge_and_count()] == [5, 5]


def test_backfill_rewrites_only_affected_partitions(spark, tmp_path):
    def list_partition_files(date):
        return sorted(
            path.name for path in (tmp_path / f"totals/report_date={date}").iterdir()
        )

    history = make_annotated_reports(
        spark, [make_report("a"), make_report("a", MONDAY + DAY)]
    )
    incremental.backfill_daily_totals(history, str(tmp_path), "history")
    monday_files = list_partition_files("2024-11-04")
    tuesday_files = list_partition_files("2024-11-05")
    for _ in range(2):
        incremental.backfill_daily_totals(
            make_annotated_reports(spark, [make_report("a"), make_report("b")]),
            str(tmp_path),
            "late",
        )
        totals = incremental.read_daily_totals(spark, str(tmp_path)).drop("report_date")
        assert_same_rows(
            totals,
            [(53.35, -6.26, 3, 2, 2, "late"), (53.35, -6.26, 1, 1, 1, "history")],
        )
    assert list_partition_files("2024-11-05") == tuesday_files
    assert list_partition_files("2024-11-04") != monday_files


def test_demand_upsert_accepts_custom_json_paths_and_is_idempotent(spark, tmp_path):
    paths = ReadingPaths(rows="$.data.points", time="$[0]", demand="$[1]")

    def make_polls(poll_id, captured_at, demand_mw):
        body = json.dumps({"data": {"points": [["2024-11-04T00:00:00Z", demand_mw]]}})
        return frame(spark, "grid_polls", [make_grid_poll(poll_id, captured_at, body)])

    newer = make_polls(1, MONDAY + 60, 20.5)
    older = make_polls(2, MONDAY, 10)
    for batch, load_name in [(newer, "newer"), (older, "older"), (older, "older")]:
        incremental.upsert_demand_series(batch, str(tmp_path), LoadId(load_name), paths)
    assert_same_rows(
        incremental.read_demand_series(spark, str(tmp_path)), [(MONDAY, 20.5, 1, 2, 2)]
    )


def test_compacted_files_are_restored_byte_for_byte(spark, raw, tmp_path):
    # Add synthetic empty, hidden and non-UTF-8 files.
    for name, content in {
        "empty.json": b"",
        "_hidden": b"a\r\n",
        "binary.json.tmp": b"\xff\x00\xc3",
    }.items():
        (raw / name).write_bytes(content)
    original = {path.name: path.read_bytes() for path in raw.iterdir()}
    housekeeping.compact_raw_snapshots(
        read_files(spark, str(raw), "*"), str(tmp_path / "archive")
    )
    archived = housekeeping.read_archived_snapshots(spark, str(tmp_path / "archive"))
    write_raw_snapshots(archived, str(tmp_path / "back"))
    for folder in (raw, tmp_path / "back"):
        assert {path.name: path.read_bytes() for path in folder.iterdir()} == original
    assert len(list(tmp_path.glob("archive/capture_date=*/*.parquet"))) == 2


def test_validation_preserves_all_reports(spark, awkward_dir, tmp_path):
    reports = read_table(spark, awkward_dir, "vehicle_reports")
    valid_df, invalid_df = map(
        spark.read.parquet, housekeeping.validate_reports(reports, str(tmp_path))
    )
    assert_same_rows(valid_df.union(invalid_df.drop("verdict")), reports)


def test_cli_lists_every_query(capsys):
    cli.main(["list"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())


def test_cli_lands_only_new_polls(spark, tmp_path):
    for run in range(2):
        captured_at = MONDAY + 66 * run
        polls = {
            "feed_polls": make_vehicle_poll(run, captured_at, snapshot()),
            "grid_polls": make_grid_poll(run, captured_at, "{}"),
        }
        for table, poll in polls.items():
            frame(spark, table, [poll]).write.parquet(
                str(tmp_path / f"{table}.parquet"), "append"
            )
        mtimes_before = {
            path: path.stat().st_mtime_ns for path in tmp_path.glob("lake/raw/*/*.json")
        }
        cli.main(
            ["ingest", "--data", str(tmp_path), "--lake", str(tmp_path / "lake")], spark
        )
        mtimes_after = {
            path: path.stat().st_mtime_ns for path in tmp_path.glob("lake/raw/*/*.json")
        }
        assert len(mtimes_after) == 2 * (run + 1)
        assert mtimes_before.items() <= mtimes_after.items()


def test_cli_saves_query_result(spark, sample_dir, tmp_path):
    cli.main(
        [
            "query",
            "rank_charging_sites",
            "--data",
            sample_dir,
            "--save",
            str(tmp_path / "top"),
        ],
        spark,
    )
    saved = spark.read.parquet(str(tmp_path / "top")).collect()
    assert [site.site_rank for site in saved] == list(range(1, 21))
