"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from fleetsite.operators.joins import BROADCAST_ROWS_SETTING
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.crossJoin.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow one retry per task to mimic a cluster.
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    """Return the root directory of the sample datasets, one per scale factor."""
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1"
    )


@pytest.fixture(scope="session")
def sample_dir(tables_root: str) -> str:
    """Return the sample dataset path: four weeks of data for about 80 buses, plus 1,000 documents."""
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case dataset and return its path."""
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_room_to_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins and partition coalescing to simulate plans for very large spatial data."""
    settings = {
        BROADCAST_ROWS_SETTING: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="module")
def run_ahead(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[..., dict[str, Future]]]:
    """Yield a function that submits a concurrent task for each selected ``name`` of a parametrized test."""
    pool = ThreadPoolExecutor(4)

    def submit_tasks(
        test_fn: Callable, task_fn: Callable[[str], object]
    ) -> dict[str, Future]:
        items = [item for item in request.session.items if item.function is test_fn]
        names = [item.callspec.params["name"] for item in items]
        return {name: pool.submit(task_fn, name) for name in names}

    yield submit_tasks
    pool.shutdown(cancel_futures=True)
