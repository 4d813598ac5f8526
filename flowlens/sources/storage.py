"""Access folders and small metadata files on any file system configured for Spark (HDFS, S3, local, ...)."""

import hashlib
import json
import re
from copy import copy
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class StoragePath:
    """A thin, ``pathlib``-like wrapper around a Hadoop path. Intended for metadata only, not table data."""

    def __init__(self, spark: SparkSession, location: str):
        self._location = str(location)
        self._jvm = spark._jvm
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(self._location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "StoragePath":
        child = copy(self)
        child._location = f"{self._location.rstrip('/')}/{name}"
        child._path = self._new_path(child._location)
        return child

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """The sorted names in this folder; none if it does not exist."""
        return list(self.listing())

    def listing(self, pattern: str = "*") -> dict[str, bool]:
        """Map each entry name matching the glob pattern to whether it is a folder."""
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        statuses = (
            self._file_system.listStatus(self._path, glob_filter)
            if self.exists()
            else []
        )
        return dict(
            sorted(
                (status.getPath().getName(), status.isDirectory())
                for status in statuses
            )
        )

    def digest(self) -> str:
        """Return the SHA-256 of this file, or of the names and digests of this folder's non-hidden entries."""
        if self.is_folder():
            entries = {
                name: (self / name).digest()
                for name in self.names()
                if not name.startswith((".", "_"))
            }
            return hashlib.sha256(json.dumps(entries).encode()).hexdigest()
        stream = self._file_system.open(self._path)
        try:
            return getattr(
                self._jvm, "org.apache.commons.codec.digest.DigestUtils"
            ).sha256Hex(stream)
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def rename(self, target: "StoragePath") -> None:
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}.")

    def remove(self) -> None:
        """Recursively delete a folder that the caller created earlier in this run."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def remove_on_exit(self) -> None:
        """Mark a folder that the caller has just created for deletion when the application exits."""
        self._file_system.deleteOnExit(self._path)

    def read_json(self) -> Any:
        stream = self._file_system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any, indent: int | None = 2) -> None:
        content = json.dumps(document, indent=indent, ensure_ascii=False) + "\n"
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
