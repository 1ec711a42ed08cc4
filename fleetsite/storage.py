"""Access individual files by name, for the few operations Spark's readers and writers do not support.

Spark chooses its own output file names and never lists empty files. Raw snapshots need explicit names
and may be empty, so they use Arrow's file systems, which work the same on the driver and on executors.
"""

from __future__ import annotations

import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}
# File systems that expose partial writes and so need an atomic rename. Object stores publish on close.
_RENAMING_FILE_SYSTEMS = ("local", "hdfs")
_URI = re.compile(r"(?P<scheme>[A-Za-z][A-Za-z0-9+.-]*):(?P<rest>/.*)", re.DOTALL)


@dataclass(frozen=True)
class Folder:
    """A folder on a local, HDFS or object-store file system. Serializable for use in tasks."""

    filesystem: fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        """Resolve ``path`` as Spark would, using the default file system if it has no scheme."""
        if not _URI.fullmatch(path):
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            default_fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
            path = default_fs.makeQualified(hadoop_path).toString()
        scheme, rest = _URI.fullmatch(path).groups()
        if scheme == "file":
            return cls(fs.LocalFileSystem(), posixpath.normpath("/" + rest.lstrip("/")))
        filesystem, root = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
        )
        return cls(filesystem, root.rstrip("/"))

    def exists(self, name: str | None = None) -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        path = self.root if name is None else self._path(name)
        return self.filesystem.get_file_info(path).type != fs.FileType.NotFound

    def entries(
        self, subfolder: str | None = None, recursive: bool = False
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the root-relative path and ``FileInfo`` of each entry in this folder or in ``subfolder``."""
        base_dir = self._path(subfolder) if subfolder else self.root
        for info in self.filesystem.get_file_info(
            fs.FileSelector(base_dir, allow_not_found=True, recursive=recursive)
        ):
            yield info.path[len(self.root) + 1 :], info

    def read(self, name: str) -> bytes:
        """Read a file's contents as bytes."""
        with self.filesystem.open_input_stream(
            self._path(name), compression=None
        ) as stream:
            return stream.read()

    def write(self, name: str, content: bytes) -> None:
        """Atomically create or replace a file, so readers never see a partial write."""
        with self._replacing(name) as stream:
            stream.write(content)

    def copy_from(self, source: Folder, name: str) -> None:
        """Stream a file from ``source`` to the same relative path in this folder."""
        with source.filesystem.open_input_stream(
            source._path(name), compression=None
        ) as input_stream:
            with self._replacing(name) as output_stream:
                shutil.copyfileobj(input_stream, output_stream, 8 << 20)

    @contextmanager
    def _replacing(self, name: str) -> Iterator[pa.NativeFile]:
        target_path = write_path = self._path(name)
        if self.filesystem.type_name in _RENAMING_FILE_SYSTEMS:
            parent = posixpath.dirname(target_path)
            self.filesystem.create_dir(parent)
            write_path = f"{parent}/.{uuid.uuid4().hex}.partial"
        with self.filesystem.open_output_stream(write_path, compression=None) as stream:
            yield stream
        if write_path != target_path:
            self.filesystem.move(write_path, target_path)

    def _path(self, name: str) -> str:
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(f"{name!r} does not name a file inside {self.root}")
        return f"{self.root}/{name}"
