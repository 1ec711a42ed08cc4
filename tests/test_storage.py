"""Tests for Parquet archives, JDBC sinks, versioned tables and the shared folder."""

from __future__ import annotations

import math
from contextlib import closing
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from fleetsite.plans import datasets
from fleetsite.sinks.files import publish_dataset, write_raw_snapshots
from fleetsite.sinks.jdbc import (
    SETTINGS_PREFIX,
    Connection,
    Database,
    configured_database,
    embedded_database,
)
from fleetsite.sinks.parquet import read_or_empty, write_partitioned_parquet
from fleetsite.sinks.versioned import GRACE_UPDATES, LoadId, VersionedTable
from fleetsite.storage import Folder
from fleetsite.workspace import (
    SHARED_FOLDER_SETTING,
    new_folder,
    scratch_scope,
    shared_folder,
    spool,
    stage,
)
from tests.brute_force import select
from tests.builders import frame, make_report
from tests.compare import as_tuples, assert_same_rows


def make_fake_cluster_session():
    """Return a minimal SparkSession stub with a cluster master URL and an empty config."""
    context = SimpleNamespace(
        master="spark://cluster:7077", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_archive_overwrites_appends_and_preserves_dates_as_strings(spark, tmp_path):
    def make_df(*dates):
        return frame(
            spark, "vehicle_reports", [make_report(start_date=date) for date in dates]
        )

    write_partitioned_parquet(make_df("19990101"), str(tmp_path))
    write_partitioned_parquet(make_df("20241021", "0010"), str(tmp_path), "overwrite")
    write_partitioned_parquet(make_df("20241021", "", None), str(tmp_path))
    stored_df = read_or_empty(spark, str(tmp_path), make_df().schema)
    assert_same_rows(
        stored_df.select(*make_df().columns),
        make_df("20241021", "20241021", "0010", None, None),
    )


def test_publish_copies_only_data_files_and_is_idempotent(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "store" / "vehicles"
    df = frame(
        spark,
        "vehicle_reports",
        [make_report(start_date="a"), make_report(start_date="b")],
    )
    write_partitioned_parquet(df, str(source))
    for non_data_file in (
        source / "notes.txt",
        source / "_temporary/0/half.parquet",
        target / "_theirs",
    ):
        non_data_file.parent.mkdir(parents=True, exist_ok=True)
        non_data_file.write_text("not data")

    assert [
        publish_dataset(spark, str(source), str(target.parent)) for _ in range(2)
    ] == [3, 3]
    data_files = [
        path.relative_to(source) for path in source.glob("start_date=*/*.parquet")
    ]
    target_files = {
        path.relative_to(target) for path in target.rglob("*") if path.is_file()
    }
    assert target_files == {*data_files, Path("_SUCCESS"), Path("_theirs")}
    assert_same_rows(
        read_or_empty(spark, str(target), df.schema).select(*df.columns), df
    )


def test_published_archive_contains_all_reports(spark, awkward_dir):
    actual = as_tuples(datasets.publish_report_archive(spark, awkward_dir))
    sql = "SELECT nullif(start_date, ''), count(*), count(vehicle_id) FROM history GROUP BY ALL"
    assert_same_rows([row[:3] for row in actual], select(sql, awkward_dir))
    assert min(row[3] for row in actual) >= 1


def test_database_preserves_strings_and_stores_non_finite_numbers_as_null(spark):
    labels = [None, "", " padded ", "Linnéa №7 🚌", "x" * 40_000]
    database = embedded_database(spark)
    for speed in (math.nan, math.inf):
        rows = [
            make_report(time=i - 2, speed=speed, vehicle_label=label)
            for i, label in enumerate(labels)
        ]
        database.write(frame(spark, "vehicle_reports", [*rows, {}]), "reports")
    expected_df = frame(
        spark,
        "vehicle_reports",
        [{**row, "speed_mps": None} for row in [*rows, {}]] * 2,
    )
    assert_same_rows(
        database.read(spark, "reports", expected_df.select("vehicle_timestamp")),
        expected_df,
    )


def test_task_retries_do_not_write_duplicates(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    files_df = spark.range(60, numPartitions=3).selectExpr(
        "STRING(id) AS file_name", "'text' AS body"
    )
    flaky_df = files_df.mapInArrow(fail_first_attempt, files_df.schema)
    assert stage(flaky_df).rows == 60
    assert (
        write_raw_snapshots(flaky_df, str(tmp_path))
        == len(list(tmp_path.glob("[0-9]*")))
        == 60
    )
    assert (
        replace(embedded_database(spark), batch_size=7).write(flaky_df, "files") == 60
    )


def test_failed_database_write_raises(spark, tmp_path):
    with pytest.raises((PySparkException, Py4JJavaError)):
        Database(f"jdbc:derby:{tmp_path}/absent").write(spark.range(1), "numbers")


def list_table_names(spark, database):
    tables_df = database.read(
        spark, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') listed"
    )
    return sorted(name.lower() for (name,) in tables_df.collect())


def test_overwrite_load_preserves_table_definitions_and_is_atomic(spark):
    database = embedded_database(spark)
    database.write(spark.range(2), "plain")
    with closing(Connection(spark, database)) as connection:
        connection.execute(
            "CREATE TABLE keyed (id BIGINT PRIMARY KEY, note VARCHAR(9) DEFAULT 'kept')"
        )
    database.load({"plain": spark.range(3), "keyed": spark.range(1)}, "overwrite")

    duplicate_keys_df = spark.range(2).union(spark.range(2))
    failing_df = spark.range(9).where("1 / (8 - id) > 0")
    for invalid_df in (duplicate_keys_df, failing_df):
        with pytest.raises((PySparkException, Py4JJavaError)):
            database.load({"plain": spark.range(7), "keyed": invalid_df}, "overwrite")
        assert_same_rows(database.read(spark, "plain"), [(0,), (1,), (2,)])
        assert_same_rows(database.read(spark, "keyed"), [(0, "kept")])
    assert database.load(
        {"plain": spark.range(1), "keyed": spark.range(4, 6)}, "overwrite"
    ) == {"plain": 1, "keyed": 2}
    assert_same_rows(database.read(spark, "keyed"), [(4, "kept"), (5, "kept")])
    assert list_table_names(spark, database) == ["keyed", "plain"]


def test_duplicate_staging_write_leaves_target_table_unchanged(spark, monkeypatch):
    database = embedded_database(spark)
    original_jdbc = DataFrameWriter.jdbc
    database.write(spark.range(1), "numbers")

    def write_twice(writer, url, table, mode, options):
        for save_mode in (mode, "append"):
            original_jdbc(writer, url, table, save_mode, options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    with pytest.raises(RuntimeError, match="gained 6 rows instead of 3"):
        database.write(spark.range(3), "numbers")
    assert database.read(spark, "numbers").count() == 1


def test_database_write_preserves_upstream_parallelism(spark):
    def add_partition_id(batches):
        for batch in batches:
            yield batch.append_column(
                "task", [TaskContext.get().partitionId()] * len(batch)
            )

    database = replace(embedded_database(spark), connections=2)
    database.write(
        spark.range(12, numPartitions=6).mapInArrow(
            add_partition_id, "id BIGINT, task BIGINT"
        ),
        "tasks",
    )
    assert database.read(spark, "tasks").select("task").distinct().count() == 6


def test_database_settings_are_read_from_session_config(spark):
    # The URL and credentials are dummy values.
    settings = {
        "url": "jdbc:postgresql://db.example/fleet",
        "user": "loader",
        "password": "made-up",
    }
    assert configured_database(spark) is None
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"{SETTINGS_PREFIX}{name}", value)
    database = configured_database(session)
    assert {"url": database.url, **database.options} == settings
    assert "made-up" not in repr(database)


def test_cluster_session_does_not_fall_back_to_local_storage():
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_fake_cluster_session())
    with pytest.raises(ValueError, match="embedded"):
        embedded_database(make_fake_cluster_session())


@pytest.mark.parametrize("configured", [None, "hdfs://names/shared"])
def test_local_session_creates_shared_folder_only_if_not_configured(configured):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    folder = shared_folder(
        SimpleNamespace(sparkContext=context, conf={SHARED_FOLDER_SETTING: configured})
    )
    assert folder == configured if configured else Path(folder).is_dir()


def test_scratch_scope_removes_only_its_own_folder(spark):
    outer_df = spool(spark.range(3))
    with scratch_scope(spark):
        scoped_folder = Folder.at(spark, new_folder(spark, "inside"))
        scoped_folder.write("file", b"content")
        assert scoped_folder.root.startswith(spark.conf.get(SHARED_FOLDER_SETTING))
    assert not scoped_folder.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("name", ["../outside.json", "/absolute.json", "a/../../b", ""])
def test_folder_write_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="inside"):
        Folder.at(spark, str(tmp_path / "raw")).write(name, b"")


def test_versioned_table_upserts_and_deletes_are_idempotent_per_load(spark, tmp_path):
    table, expected = (
        VersionedTable(spark, str(tmp_path), "key BIGINT, value BIGINT", ["key"]),
        {},
    )
    for batch_id in range(18):
        key, value = [None, 1, 2, 3, 4][batch_id % 5], (
            None if batch_id % 4 == 0 else batch_id
        )
        df = spark.range(1).select(
            lit(key).cast("long").alias("key"), lit(value).cast("long").alias("value")
        )
        table.add(df, LoadId("feed", batch_id), removed=lit(batch_id % 3 == 2))
        table.add(df.withColumn("value", col("value") + 1), LoadId("feed", batch_id))
        expected = {
            k: v
            for k, v in {**expected, key: value}.items()
            if k != key or batch_id % 3 < 2
        }
        assert_same_rows(table.read(), list(expected.items()))


def test_versioned_table_deletes_only_its_own_superseded_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id BIGINT").replace(spark.range(1))
    (previous_run_version,) = tmp_path.glob("version-*")
    table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    for _ in range(GRACE_UPDATES):
        table.replace(spark.range(3))
    assert snapshot_df.count() == 2
    table.replace(spark.range(4))
    assert str(previous_run_version) in table.retired_folders()
    assert len(table.retired_folders()) == 1 + GRACE_UPDATES


def test_versioned_table_is_unchanged_after_failed_update(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    table.replace(spark.range(2), LoadId("feed", 0))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(9).where("ASSERT_TRUE(id < 8) IS NULL"), LoadId("feed", 1)
        )
    assert not table.contains(LoadId("feed", 1))
    assert_same_rows(table.read(), [(0,), (1,)])
