"""File I/O for manifests, pointers, audit records and documents on Hadoop-compatible file systems."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from contextlib import closing
from datetime import UTC, date, datetime
from decimal import Decimal
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 2**20


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def _json_default(value: Any) -> Any:
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, Decimal):
        return float(value)
    raise TypeError(f"cannot write {type(value).__name__} as JSON")


def json_text(value: Any) -> str:
    """Serialize a value to a single line of strict JSON."""
    return json.dumps(value, ensure_ascii=False, allow_nan=False, default=_json_default)


class FileSlice(NamedTuple):
    """A reference to a file's contents from a byte offset to the end."""

    path: str
    offset: int = 0


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._context = spark.sparkContext
        self._hadoop = self._context._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._copy = self._context._jvm.org.apache.hadoop.io.IOUtils.copyBytes
        file_system = self._path(root).getFileSystem(
            self._context._jsc.hadoopConfiguration()
        )
        # Use the raw file system on local disk, where checksum sidecar files would make renames non-atomic.
        self._fs = (
            file_system.getRawFileSystem()
            if file_system.getUri().getScheme() == "file"
            else file_system
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path(path)).getLen()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        with closing(self._fs.open(self._path(path))) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, path: str, value: Any) -> None:
        """Write a small JSON file atomically."""
        self.write_pieces(path, [json_text(value)])

    def write_pieces(self, path: str, chunks: Iterable[str | FileSlice]) -> None:
        """Write a file atomically, so readers never see partial content. ``FileSlice`` chunks are streamed."""
        target_path = self._path(path)
        staging_path = self._path(
            target_path.getParent(), f".{uuid.uuid4().hex}.staged"
        )
        with closing(self._fs.create(staging_path, False)) as output_stream:
            for chunk in chunks:
                if isinstance(chunk, str):
                    output_stream.write(chunk.encode())
                else:
                    with closing(self._fs.open(self._path(chunk.path))) as input_stream:
                        input_stream.seek(chunk.offset)
                        self._copy(input_stream, output_stream, COPY_BUFFER_BYTES)
        if not self._fs.rename(staging_path, target_path):
            self._rename_over(staging_path, target_path)

    def new_folder(self, parent: str, prefix: str) -> RunOwnedFolder:
        """Return a uniquely named directory under ``parent``. It is not created until the first write."""
        return RunOwnedFolder(self, f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}")

    def _rename_over(self, source: Any, target: Any) -> None:
        """Rename with overwrite, which HDFS supports only through ``FileContext``."""
        rename_enum = self._hadoop.Options.Rename
        options = self._context._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        ).rename(source, target, options)


class RunOwnedFolder:
    """A uniquely named directory owned by this run. Deletes are restricted to such directories."""

    def __init__(self, fs: FileSystem, path: str) -> None:
        self._files = fs
        self.path = path
        self.name = path.rpartition("/")[2]

    def remove(self, entry: str = "") -> None:
        """Recursively delete one entry, or the whole directory if no entry is given."""
        self._files._fs.delete(self._files._path(f"{self.path}/{entry}"), True)
