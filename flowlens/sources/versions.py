"""A versioned directory with atomic commits, so readers never see a partially written version."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from flowlens.sources.storage import StoragePath

_METADATA_FILE = "_NOTE.json"
_COMMIT_MARKER = "_COMMITTED"


class Version(NamedTuple):
    path: StoragePath
    note: dict


class VersionedFolder:
    """A directory of immutable, numbered versions. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = StoragePath(spark, folder)
        self._added: dict[str, StoragePath] = {}

    def newest(self) -> Version | None:
        return next(self.newest_first(), None)

    def newest_first(self) -> Iterator[Version]:
        for number in reversed(self._numbers()):
            path = self._path_of(number)
            if (path / _COMMIT_MARKER).exists():
                yield Version(path, (path / _METADATA_FILE).read_json())

    @contextmanager
    def new_version(self, metadata: Mapping | None = None) -> Iterator[StoragePath]:
        """Yield a staging directory and commit it as the latest version if the block succeeds.

        ``metadata`` is written after the block, so it includes any changes made there. The commit marker is
        written last because directory renames are not atomic on object stores.
        """
        staging = self._folder / f"_staging-{uuid.uuid4().hex}"
        staging.make_folder()
        try:
            yield staging
            (staging / _METADATA_FILE).write_json(dict(metadata or {}))
            version_path = self._path_of(max(self._numbers(), default=0) + 1)
            staging.rename(version_path)
        except BaseException:
            staging.remove()
            raise
        (version_path / _COMMIT_MARKER).write_json(True)
        self._added[version_path.name] = version_path

    def expire(self, names: Iterable[str]) -> None:
        """Delete the named versions, skipping any that this instance did not create."""
        for name in self._added.keys() & names:
            self._added.pop(name).remove()

    def _numbers(self) -> list[int]:
        return sorted(
            int(name[1:])
            for name in self._folder.names()
            if name[0] == "v" and name[1:].isdecimal()
        )

    def _path_of(self, number: int) -> StoragePath:
        return self._folder / f"v{number:08d}"
