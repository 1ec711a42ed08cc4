"""Write files with explicit names from the executors.

Writes are atomic and idempotent, so task retries and speculative execution are safe.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetsite.storage import Folder

COMPLETION_MARKER = "_SUCCESS"


def write_raw_snapshots(snapshots: DataFrame, output_dir: str) -> int:
    """Write each row's ``body`` to its unique ``file_name``, and return the number of files written.

    Existing files with the same name are overwritten; all others are kept.
    """
    target = Folder.at(snapshots.sparkSession, output_dir)
    target.filesystem.create_dir(target.root)
    return _for_each_row(
        snapshots.select("file_name", col("body").cast("binary")), target.write
    )


def publish_dataset(
    spark: SparkSession, dataset: str, store: str, prefix: str = "vehicles"
) -> int:
    """Copy a Parquet dataset to ``store/prefix``, and return the number of files published.

    Partition directories and file names are preserved, so republishing overwrites files without
    duplicating rows. Checksums and temporary files from incomplete writes are skipped. The
    completion marker is copied last, once all data is in place.
    """
    source = Folder.at(spark, dataset)
    if not source.exists():
        raise FileNotFoundError(f"There is no dataset at {dataset}")
    target = Folder.at(spark, f"{store.rstrip('/')}/{prefix}")
    file_count = _for_each_row(
        _list_data_files(spark, source), lambda name: target.copy_from(source, name)
    )
    if source.exists(COMPLETION_MARKER):
        target.copy_from(source, COMPLETION_MARKER)
        file_count += 1
    return file_count


def _list_data_files(spark: SparkSession, dataset: Folder) -> DataFrame:
    """Return each Parquet file's relative path as ``name``, traversing top-level entries in parallel."""

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if entries := [
            {"name": name, "is_file": info.is_file} for name, info in dataset.entries()
        ]:
            yield pa.RecordBatch.from_pylist(entries)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            nested_files = (
                name
                for name, info in dataset.entries(entry["name"], recursive=True)
                if info.is_file
            )
            files = [entry["name"]] if entry["is_file"] else nested_files
            if names := [
                name
                for name in files
                if name.endswith(".parquet") and not _is_hidden(name)
            ]:
                yield pa.record_batch({"name": names})

    num_tasks = spark.sparkContext.defaultParallelism
    entries = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, "name STRING, is_file BOOLEAN"
    )
    return (
        entries.repartition(num_tasks, "name")
        .mapInArrow(list_files, "name STRING")
        .repartition(num_tasks, "name")
    )


def _is_hidden(path: str) -> bool:
    return any(part[0] in "_." and "=" not in part for part in path.split("/"))


def _for_each_row(df: DataFrame, action: Callable[..., None]) -> int:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_count = 0
        for batch in batches:
            for values in zip(*batch.columns):
                action(*(value.as_py() for value in values))
            row_count += batch.num_rows
        yield pa.record_batch({"done": [row_count]})

    return sum(
        result.done
        for result in df.mapInArrow(process_partition, "done BIGINT").collect()
    )
