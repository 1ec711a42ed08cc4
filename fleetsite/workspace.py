"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A result that is read more than once, or that an iteration builds on, is stored there. It is then
computed once and survives the loss of any executor.
"""

from __future__ import annotations

import atexit
import json
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, struct, to_json

from fleetsite.storage import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_open_scopes: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # Spark applies this setting at startup only, so later changes must be applied explicitly.
        if not current_dir or not posixpath.dirname(current_dir).endswith(
            urlsplit(configured_dir).path.strip("/")
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="fleetsite-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch scope, or else the checkpoint directory."""
    parent = _open_scopes[-1] if _open_scopes else shared_folder(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a temporary parent directory for ``new_folder`` paths and delete only that directory on exit.

    DataFrames created inside the scope must not be used after it exits.
    """
    path = new_folder(spark, "run")
    scratch_dir = Folder.at(spark, path)
    scratch_dir.filesystem.create_dir(scratch_dir.root)
    _open_scopes.append(path)
    try:
        yield
    finally:
        _open_scopes.remove(path)
        scratch_dir.filesystem.delete_dir(scratch_dir.root)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to a reliable checkpoint and return it with its lineage truncated."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def spool(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet. Use for large or wide tables, or when accurate size statistics matter."""
    spark = frame.sparkSession
    path = new_folder(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame with the row count and metrics collected while writing it."""

    frame: DataFrame
    rows: int
    metrics: Mapping[str, Any]

    def select(self, *columns: Column | str) -> Staged:
        """Select ``columns``, keeping the row count and metrics."""
        return replace(self, frame=self.frame.select(*columns))


def observe_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Attach the aggregates in ``metrics`` to ``frame``, to be evaluated by its first action.

    Returns the observed DataFrame and a function that fetches the metric values after that action.
    """
    observation = Observation()
    # Serialize to JSON because Observation returns arrays to Python as opaque JVM objects.
    metrics_struct = struct(*[metric.alias(name) for name, metric in metrics.items()])
    metrics_json = to_json(metrics_struct, {"ignoreNullFields": "false"}).alias("json")
    return frame.observe(observation, metrics_json), lambda: json.loads(
        observation.get["json"]
    )


def stage(
    frame: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    **metrics: Column,
) -> Staged:
    """Materialize ``frame`` and evaluate the aggregates in ``metrics`` in the same pass."""
    observed_df, get_metrics = observe_metrics(frame, _rows=count("*"), **metrics)
    materialized_df = materialize_fn(observed_df)
    metric_values = get_metrics()
    return Staged(materialized_df, metric_values.pop("_rows"), metric_values)
