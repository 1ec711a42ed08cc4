"""Parquet tables with atomic, idempotent in-place updates.

Spark cannot overwrite a dataset that the same plan reads, and a failed overwrite loses data. Each
update therefore writes a new directory and then swaps a small manifest listing the live versions and
committed loads. A crash leaves the previous table intact, and a replayed load is detected and skipped.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from fleetsite.sinks.parquet import empty_frame
from fleetsite.storage import Folder

# Number of versions at one compaction level that are merged into a single version at the next level.
MERGE_FACTOR = 8
# Number of updates a superseded version is retained for, so that in-flight readers can finish.
GRACE_UPDATES = 3

_MANIFEST = "_manifest.json"


class LoadId(NamedTuple):
    """Idempotency key for an update: its source and an increasing per-source sequence number."""

    source: str
    number: int = 0


class VersionedTable:
    """A table that supports full overwrites and incremental writes whose cost scales with the rows added.

    If ``key`` is set, added rows are upserted by key. Filters on key columns are pushed down to the
    files, which are sorted by ``order`` to enable data skipping.
    An instance deletes only the superseded versions that it wrote itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        order: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.order = order
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder.at(spark, path)
        self._own: set[str] = set()
        self._recently_live: deque[set[str]] = deque(maxlen=GRACE_UPDATES + 1)

    def contains(self, load_id: LoadId) -> bool:
        """Return whether this load, or a later one from the same source, has been committed."""
        return self._manifest()["loads"].get(load_id.source, -1) >= load_id.number

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata that updates have stored in the manifest."""
        return self._manifest()["notes"]

    def read(self) -> DataFrame:
        """Return the current snapshot, which remains valid for the next ``GRACE_UPDATES`` updates."""
        live_versions = list(self._manifest()["live"])
        if not live_versions:
            return empty_frame(self.spark, self.schema)
        return (
            self._latest(live_versions).where("NOT _removed").select(*self.schema.names)
        )

    def replace(
        self, rows: DataFrame, load_id: LoadId | None = None, **metadata: Any
    ) -> None:
        """Overwrite the table with ``rows``, unless the load is already committed."""
        if not (load_id and self.contains(load_id)):
            self._commit(
                {self._write(rows.withColumn("_removed", lit(False))): 0},
                load_id,
                metadata,
            )

    def add(
        self,
        rows: DataFrame,
        load_id: LoadId,
        removed: Column | None = None,
        **metadata: Any,
    ) -> None:
        """Add ``rows`` (one per key) unless the load is committed. Rows matching ``removed`` are tombstones."""
        if self.contains(load_id):
            return
        changes_df = rows.withColumn(
            "_removed", lit(False) if removed is None else removed
        )
        live = self._manifest()["live"] | {self._write(changes_df): 0}
        self._commit(live, load_id, metadata)
        # Tiered compaction keeps both write amplification and the number of live versions logarithmic.
        while (
            len(latest := list(live)[-MERGE_FACTOR:]) == MERGE_FACTOR
            and live[latest[0]] == live[latest[-1]]
        ):
            older_versions = {
                version: level
                for version, level in live.items()
                if version not in latest
            }
            compacted_df = (
                self._latest(latest)
                if older_versions
                else self._latest(latest).where("NOT _removed")
            )
            live = older_versions | {
                self._write(compacted_df.hint("rebalance")): live[latest[0]] + 1
            }
            self._commit(live, None, {})

    def retired_folders(self) -> list[str]:
        """List unreferenced directories, such as those left by earlier runs, for a retention job to expire."""
        directories = {
            name for name, info in self._folder.entries() if not info.is_file
        }
        return [
            f"{self.path}/{name}"
            for name in sorted(directories - set(self._manifest()["live"]))
        ]

    def _latest(self, versions: Sequence[str]) -> DataFrame:
        storage_schema = (
            StructType(list(self.schema))
            .add("_removed", "boolean")
            .add("_update", "long")
        )
        df = self.spark.read.schema(storage_schema).parquet(
            *[f"{self.path}/{name}" for name in versions]
        )
        if not self.key or len(versions) == 1:
            return df
        value_columns = [
            name for name in (*self.schema.names, "_removed") if name not in self.key
        ]
        return df.groupBy(*self.key).agg(
            *[max_by(name, "_update").alias(name) for name in value_columns]
        )

    def _write(self, rows: DataFrame) -> str:
        version = f"version-{uuid.uuid4().hex}"
        sequence_col = lit(self._manifest()["updates"]).cast("long").alias("_update")
        rows = rows.select(*self.schema.names, "_removed", sequence_col)
        (rows.sortWithinPartitions(self.order) if self.order else rows).write.parquet(
            f"{self.path}/{version}"
        )
        self._own.add(version)
        return version

    def _commit(
        self,
        live_versions: dict[str, int],
        load_id: LoadId | None,
        metadata: dict[str, Any],
    ) -> None:
        """Publish ``live_versions``, a mapping of version name to compaction level, ordered oldest first."""
        manifest = self._manifest()
        manifest |= {
            "live": live_versions,
            "notes": manifest["notes"] | metadata,
            "updates": manifest["updates"] + 1,
        }
        if load_id:
            manifest["loads"][load_id.source] = load_id.number
        self._folder.write(_MANIFEST, json.dumps(manifest).encode())
        self._recently_live.append(set(live_versions))
        for version in self._own.difference(*self._recently_live):
            self._folder.filesystem.delete_dir(f"{self._folder.root}/{version}")
            self._own.remove(version)

    def _manifest(self) -> dict:
        if self._folder.exists(_MANIFEST):
            return json.loads(self._folder.read(_MANIFEST))
        return {"live": {}, "loads": {}, "notes": {}, "updates": 0}
