"""Read folders of text files as one row per file: ``file_name``, ``modified_at`` (UTC) and ``body``.

Spark's file scan skips empty files and file names that it treats as hidden or cannot open. Those few
files are backfilled from a directory listing, so no file is dropped because of its name or size.
"""

from __future__ import annotations

import fnmatch
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    substring_index,
    unix_micros,
    when,
)

from fleetsite.sinks.parquet import empty_frame
from fleetsite.sources.listing import exists, list_files
from fleetsite.sources.tables import UNLIMITED_FILE_AGE, SCHEMAS
from fleetsite.storage import Folder
from fleetsite.workspace import spool

SNAPSHOT_FILES = "*.json"
FILES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
# File names that Spark treats as hidden or in progress, or that Hadoop cannot open.
_UNSCANNABLE_NAME_PATTERN = r"^[_.]|:|\._COPYING_$"


def read_files(
    spark: SparkSession,
    folder: str,
    pattern: str = SNAPSHOT_FILES,
    keep_empty: bool = True,
) -> DataFrame:
    """Read every file in ``folder`` whose name matches the glob ``pattern``."""
    files_df = _as_text(
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    missed_files = _MissedFiles.list(spark, folder, pattern, keep_empty)
    return (
        files_df.union(missed_files.read(missed_files.entries))
        if missed_files
        else files_df
    )


def read_file_stream(
    spark: SparkSession,
    folder: str,
    backfill_path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the snapshot files landing in ``folder``, reading each once however late it arrives.

    Files missed by the scan are read from the table at ``backfill_path``, which
    ``backfill_missed_files`` populates. It is called once here; a long-running job must call it
    again periodically.
    """
    backfill_missed_files(spark, folder, backfill_path)
    options = {
        "maxFileAge": UNLIMITED_FILE_AGE,
        "maxFilesPerTrigger": max(files_per_batch, 1),
    }
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**options)
    )
    backfill_df = (
        spark.readStream.schema(SCHEMAS["feed_files"])
        .options(**options)
        .parquet(backfill_path)
    )
    return _as_text(reader.option("pathGlobFilter", SNAPSHOT_FILES).load(folder)).union(
        backfill_df
    )


def backfill_missed_files(spark: SparkSession, folder: str, backfill_path: str) -> None:
    """Append snapshots missed by the scan of ``folder`` to ``backfill_path``, unless already there.

    A file that was empty during an earlier backfill is ingested again once it has content.
    """
    if not exists(spark, backfill_path):
        empty_frame(spark, SCHEMAS["feed_files"]).write.parquet(backfill_path)
    if missed_files := _MissedFiles.list(
        spark, folder, SNAPSHOT_FILES, keep_empty=True
    ):
        existing_df = spark.read.schema("file_name STRING, is_empty BOOLEAN").parquet(
            backfill_path
        )
        new_df = missed_files.entries.join(
            existing_df, ["file_name", "is_empty"], "left_anti"
        )
        if not new_df.isEmpty():
            missed_files.read(new_df).withColumn(
                "is_empty", col("body") == ""
            ).write.parquet(backfill_path, mode="append")


@dataclass(frozen=True)
class _MissedFiles:
    """Listing ``entries`` for the files that Spark's scan of ``folder`` misses."""

    folder: str
    entries: DataFrame
    all_empty: bool

    @classmethod
    def list(
        cls, spark: SparkSession, folder: str, pattern: str, keep_empty: bool
    ) -> _MissedFiles | None:
        is_empty = pc.field("size") == 0
        is_missed = pc.if_else(
            is_empty,
            keep_empty,
            pc.match_substring_regex(pc.field("file_name"), _UNSCANNABLE_NAME_PATTERN),
        )
        entries_df, all_empty = None, True
        for page in list_files(spark, folder):
            page = page.filter(is_missed)
            matching_names = pa.array(
                fnmatch.filter(page["file_name"].to_pylist(), pattern), pa.string()
            )
            if len(page := page.filter(pc.field("file_name").isin(matching_names))):
                page_df = spark.createDataFrame(
                    page, "file_name STRING, size BIGINT, modified_at TIMESTAMP_NTZ"
                )
                # Spool later pages to storage so that at most two are held in memory.
                entries_df = entries_df.union(spool(page_df)) if entries_df else page_df
                all_empty &= not pc.max(page["size"]).as_py()
        return entries_df and cls(
            folder, entries_df.withColumn("is_empty", col("size") == 0), all_empty
        )

    def read(self, entries_df: DataFrame) -> DataFrame:
        """Read the text of the given entries. Hadoop cannot open these file names, so tasks use Arrow."""
        if self.all_empty:
            return entries_df.select("file_name", "modified_at", lit("").alias("body"))
        source = Folder.at(entries_df.sparkSession, self.folder)

        @arrow_udf("binary")
        def read_content(names: pa.Array) -> pa.Array:
            return pa.array(
                [source.read(name) if name else b"" for name in names.to_pylist()],
                pa.binary(),
            )

        body = read_content(when(~col("is_empty"), col("file_name"))).cast("string")
        return entries_df.select("file_name", "modified_at", body.alias("body"))


def _as_text(binary_df: DataFrame) -> DataFrame:
    since_epoch = unix_micros("modificationTime") * expr("INTERVAL '0.000001' SECOND")
    return binary_df.where(
        ~col("_metadata.file_name").rlike(_UNSCANNABLE_NAME_PATTERN)
    ).select(
        substring_index("path", "/", -1).alias("file_name"),
        (expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch).alias("modified_at"),
        col("content").cast("string").alias("body"),
    )
