"""Streaming results must match batch results for any arrival order, across restarts and after a crash."""

from __future__ import annotations

import json
import random
import time
from pathlib import Path
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from fleetsite.operators import sites
from fleetsite.operators.grid import demand_readings
from fleetsite.operators.reports import annotate
from fleetsite.plans import streams
from fleetsite.plans.statements import build_statement
from fleetsite.sinks.landing import LandingZone
from fleetsite.sources.polls import check_grid_polls
from fleetsite.sources.tables import SCHEMAS, read_table, read_table_stream
from fleetsite.streaming import aggregates, control, histories, intake
from fleetsite.streaming.control import await_all
from tests import awkward
from tests.builders import (
    DAY,
    MONDAY,
    make_annotated_reports,
    make_arrow_table,
    make_grid_body,
    make_grid_poll,
    make_report,
    snapshot,
)
from tests.compare import assert_same_rows, run_sql


def stored_ranking(spark, folder):
    return aggregates.live_table(spark, folder, "site_ranking").read()


REPORT_JOBS = {
    "stream_refresh_tables": (
        aggregates.stream_traffic_tables,
        aggregates.stacked_traffic_tables,
    ),
    "stream_site_ranking": (aggregates.stream_site_ranking, stored_ranking),
    "stream_distinct_positions": (
        histories.stream_distinct_positions,
        histories.stored_distinct_positions,
    ),
    "stream_congestion_alerts": (
        histories.stream_congestion_alerts,
        histories.stored_congestion_alerts,
    ),
    "stream_vehicle_sessions": (
        histories.stream_vehicle_sessions,
        histories.stored_vehicle_sessions,
    ),
}


class FileStreamSource:
    """An input directory for one table and the streaming DataFrame that reads it."""

    def __init__(self, spark, root, table):
        self.table, self.folder = table, root / table
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.folder))

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(make_arrow_table(self.table, rows), self.folder / ".arriving")
        (self.folder / ".arriving").rename(self.folder / f"{file_index}.parquet")


def crash_before_commit(rows, apply, *arguments, **options):
    """Like ``for_each_batch``, but fail after writing a micro-batch, before Spark commits it to the checkpoint."""

    def apply_and_crash(batch_df, load_id):
        apply(batch_df, load_id)
        raise ConnectionError("stopped on purpose")

    return control.for_each_batch(rows, apply_and_crash, *arguments, **options)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "vehicle_reports")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_out_of_order_stream_matches_batch_after_crash(
    spark, awkward_dir, inbox, folder, monkeypatch, name
):
    job, read_output = REPORT_JOBS[name]
    rows = awkward.reports()
    random.Random(name).shuffle(rows)
    inbox.deliver(rows[:400])
    await_all(job(annotate(inbox.stream), folder))

    inbox.deliver(rows[400:900])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(f"{job.__module__}.for_each_batch", crash_before_commit)
        await_all(job(annotate(inbox.stream), folder))

    inbox.deliver(rows[900:])
    await_all(job(annotate(inbox.stream), folder))
    assert_same_rows(
        read_output(spark, folder), run_sql(build_statement(name), awkward_dir)
    )


def test_late_report_retracts_all_alerts_for_its_day(spark, inbox, folder):
    alert_counts = []
    for rows in ([make_report(speed=1.0)] * 3, [make_report(speed=30.0)]):
        inbox.deliver(rows)
        await_all(histories.stream_congestion_alerts(annotate(inbox.stream), folder))
        alert_counts.append(histories.stored_congestion_alerts(spark, folder).count())
    assert alert_counts == [3, 0]


def test_late_report_merges_sessions_ending_days_apart(spark, inbox, folder):
    long_session = [
        make_report(time=MONDAY + 1700 + 900 * n) for n in range(2 * DAY // 900)
    ]
    for rows in (
        [make_report(time=MONDAY - 100), *long_session],
        [make_report(time=MONDAY + 800, speed=0.0)],
    ):
        inbox.deliver(rows)
        await_all(histories.stream_vehicle_sessions(annotate(inbox.stream), folder))
    merged_session = (
        "bus",
        MONDAY - 100,
        long_session[-1]["vehicle_timestamp"],
        len(long_session) + 2,
        1,
    )
    assert_same_rows(histories.stored_vehicle_sessions(spark, folder), [merged_session])


def test_timeline_applies_revisions_and_tolerates_malformed_responses(
    spark, tmp_path, inbox, folder
):
    grid_source = FileStreamSource(spark, tmp_path, "grid_polls")

    def ingest_and_read_timeline(source, rows):
        source.deliver(rows)
        await_all(
            aggregates.stream_timeline(
                annotate(inbox.stream), demand_readings(grid_source.stream), folder
            )
        )
        return [
            tuple(row)
            for row in aggregates.live_table(spark, folder, "timeline").read().collect()
        ]

    assert ingest_and_read_timeline(inbox, [make_report(speed=0.0)]) == [
        (MONDAY, 1, 1, None)
    ]
    initial_polls = [
        make_grid_poll(1, MONDAY + 60, make_grid_body((MONDAY, 10))),
        make_grid_poll(2, MONDAY, awkward.ERROR_PAGE),
    ]
    assert ingest_and_read_timeline(grid_source, initial_polls) == [
        (MONDAY, 1, 1, 10.0)
    ]
    newer_poll = make_grid_poll(3, MONDAY + 120, make_grid_body((MONDAY, 11)))
    older_poll = make_grid_poll(4, MONDAY, make_grid_body((MONDAY, 9)))
    assert ingest_and_read_timeline(grid_source, [newer_poll, older_poll]) == [
        (MONDAY, 1, 1, 11.0)
    ]


def test_running_file_stream_appends_new_files_and_records_malformed_files(
    spark, tmp_path, folder
):
    raw_dir = tmp_path / "raw"
    body = json.dumps(snapshot(make_report()), indent=2)
    raw_dir.mkdir()
    (raw_dir / "first.json").write_text(body)
    await_all(intake.stream_vehicle_positions(spark, str(raw_dir), folder))

    query = intake.stream_vehicle_positions(
        spark, str(raw_dir), folder, "100 milliseconds", 1, sweep_s=0.2
    )
    new_files = {
        "second.json": json.dumps(snapshot(make_report(), make_report())),
        "page.json": awkward.ERROR_PAGE,
    }
    try:
        for name, text in {**new_files, "empty.json": "", "08:15.json": body}.items():
            (tmp_path / name).write_text(text)
            (tmp_path / name).rename(raw_dir / name)
        deadline = time.monotonic() + 60
        while (
            intake.read_vehicle_positions(spark, folder).count() < 4
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    file_names_df = intake.read_vehicle_positions(spark, folder).select("file_name")
    assert_same_rows(
        file_names_df,
        [("first.json",), ("second.json",), ("second.json",), ("08:15.json",)],
    )
    assert_same_rows(
        intake.read_skipped_vehicle_files(spark, folder),
        [("page.json",), ("empty.json",)],
    )


def test_rows_appended_between_restarts_are_ingested_exactly_once(
    spark, tmp_path, folder
):
    table_dir = tmp_path / "grid_polls.parquet"
    table_dir.mkdir()
    for poll_id in range(4):
        pq.write_table(
            make_arrow_table("grid_polls", [make_grid_poll(poll_id, MONDAY, "{}")]),
            table_dir / f"{poll_id}.parquet",
        )
        result_df = streams.stream_grid_demand(spark, str(tmp_path), folder)
        assert sorted(row.poll_id for row in result_df.collect()) == list(
            range(poll_id + 1)
        )


@pytest.fixture(scope="module")
def long_runs(spark, tmp_path_factory, run_ahead):
    def measure_writes(name):
        """Run a job and return the bytes written per batch and the highest final version count of any table."""
        root = tmp_path_factory.mktemp(name)
        source = FileStreamSource(spark, root, "vehicle_reports")
        version_stats = {}
        query = REPORT_JOBS[name][0](
            annotate(source.stream), str(root / "job"), "0 seconds"
        )
        try:
            for batch_id in range(20):
                positions = [
                    (50 + batch_id / 10, 1 + index / 50) for index in range(300)
                ]
                source.deliver(
                    [
                        make_report(str(pos), MONDAY + 65 * batch_id, pos, 1.0)
                        for pos in positions
                    ]
                    * 3
                )
                query.processAllAvailable()
                for version in set(root.glob("job/*/version-*")) - set(version_stats):
                    version_stats[version] = batch_id, sum(
                        file.stat().st_size for file in version.iterdir()
                    )
        finally:
            query.stop()
        sizes = [
            sum(size for index, size in version_stats.values() if index == batch_id)
            for batch_id in range(20)
        ]
        return sizes, max(
            len(list(table_dir.glob("version-*")))
            for table_dir in Path(root, "job").iterdir()
        )

    return run_ahead(test_a_batch_writes_as_little_late_as_early, measure_writes)


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_a_batch_writes_as_little_late_as_early(long_runs, name):
    bytes_per_batch, retained_versions = long_runs[name].result()
    assert 0 < median(bytes_per_batch[-5:]) <= 1.5 * median(bytes_per_batch[1:6])
    assert retained_versions <= 8


def test_pruned_cell_reenters_ranking_when_scores_are_rescaled(spark, inbox, folder):
    def make_cell_reports(cell_index, num_reports, **overrides):
        return [make_report(at=(50 + cell_index / 100, 1.0), **overrides)] * num_reports

    null_speed_reports = [
        row
        for cell_index in range(60)
        for row in make_cell_reports(cell_index, 3, speed=None)
    ]
    rows = []
    for batch in (
        null_speed_reports + make_cell_reports(70, 1),
        make_cell_reports(80, 1, bearing=None),
        make_cell_reports(90, 300),
    ):
        rows += batch
        inbox.deliver(batch)
        await_all(
            aggregates.stream_site_ranking(annotate(inbox.stream), folder, count=2)
        )
        expected_df = sites.rank_charging_sites(
            make_annotated_reports(spark, rows), 2
        ).drop("distinct_vehicles")
        assert_same_rows(stored_ranking(spark, folder), expected_df)
    assert sorted(row.cluster_lat for row in expected_df.collect()) == [50.7, 50.9]


def test_rerun_is_idempotent_and_retains_skipped_polls(spark, awkward_dir, folder):
    first_run = streams.stream_grid_demand(spark, awkward_dir, folder).toArrow()
    assert_same_rows(streams.stream_grid_demand(spark, awkward_dir, folder), first_run)
    assert first_run.num_rows + intake.read_skipped_grid_polls(
        spark, folder
    ).count() == len(awkward.grid_polls())


def test_failing_stream_does_not_stop_other_streams(spark, tmp_path, inbox):
    grid_source = FileStreamSource(spark, tmp_path, "grid_polls")
    zone = LandingZone.under(str(tmp_path), "grid")
    grid_source.deliver([make_grid_poll(1, MONDAY, "{}")])
    inbox.deliver([make_report()])
    failing_query = crash_before_commit(
        inbox.stream, lambda batch_df, load_id: None, str(tmp_path / "failing"), None
    )
    healthy_query = intake.stream_landing(
        check_grid_polls(grid_source.stream), zone, str(tmp_path / "healthy")
    )
    with pytest.raises(StreamingQueryException, match="on purpose"):
        await_all(failing_query, healthy_query)
    assert zone.origins(spark).count() == 1


def test_load_ids_are_distinct_across_checkpoints(inbox, tmp_path):
    inbox.deliver([make_report()])
    load_ids = []

    def record_load_id(batch_df, load_id):
        load_ids.append(load_id)

    for name in ("one", "other"):
        await_all(
            control.for_each_batch(
                inbox.stream, record_load_id, str(tmp_path / name), None
            )
        )
    assert [load_id.number for load_id in load_ids] == [0, 0]
    assert load_ids[0].source != load_ids[1].source


@pytest.mark.parametrize("files", [1, 7])
def test_table_stream_reads_all_rows_in_bounded_batches(
    spark, sample_dir, tmp_path, folder, files
):
    polls_df = read_table(spark, sample_dir, "grid_polls")
    polls_df.repartition(files).write.parquet(str(tmp_path / "grid_polls.parquet"))
    batches = []

    def collect_batch(batch_df, load_id):
        batches.append(batch_df.select("poll_id").collect())

    stream_df = read_table_stream(spark, str(tmp_path), "grid_polls", batch_bytes=1)
    await_all(control.for_each_batch(stream_df, collect_batch, folder, None))
    assert len(batches) == files
    assert_same_rows(sum(batches, []), polls_df.select("poll_id"))
