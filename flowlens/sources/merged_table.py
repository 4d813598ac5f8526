"""A merge-on-read Parquet table that supports upserts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowlens.sources.storage import StoragePath, escape_glob
from flowlens.sources.versions import Version, VersionedFolder

COMPACTION_THRESHOLD = 8


class MergedTable:
    """A table that merges rows with the same key using ``combine``, a schema-preserving aggregation.

    Each merge writes a new layer, and reads combine the layers. Compaction is size-tiered: once ``fold_from``
    recent layers have similar sizes, the next merge compacts only those into its new layer. A row is thus
    rewritten only when its layer grows severalfold, and small updates never rewrite a large table. Each merge
    commits one version atomically, so an interrupted merge leaves the table unchanged.

    Superseded layers written by this instance are deleted one compaction later, giving readers a grace period.
    Those from earlier runs are left to a retention policy; the latest version's ``note`` lists the active layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame],
        fold_from: int = COMPACTION_THRESHOLD,
    ):
        self._spark = spark
        self._folder = StoragePath(spark, folder)
        self._versions = VersionedFolder(spark, folder)
        self._combine = combine
        self._fold_from = fold_from
        self._replaced: list[str] = []

    def merge(self, updates: DataFrame, merge_id: str | None = None) -> bool:
        """Upsert ``updates``, which must have one row per key. Repeating the last ``merge_id`` is a no-op returning False."""
        if merge_id is not None and merge_id == self.last_merge_id():
            return False
        layers = _list_layers(self._versions.newest())
        if layers_to_compact := self._due_for_folding(layers):
            updates = self._combine(updates.unionByName(self._read(layers_to_compact)))
        with self._versions.new_version(
            {"merge_id": merge_id, "layers": layers[len(layers_to_compact) :]}
        ) as version:
            updates.write.parquet(str(version / "rows"))
        if layers_to_compact:
            self._versions.expire(self._replaced)
            self._replaced = layers_to_compact
        return True

    def last_merge_id(self) -> str | None:
        latest_version = self._versions.newest()
        return latest_version.note["merge_id"] if latest_version else None

    def read(self) -> DataFrame | None:
        """Return the current rows, or ``None`` before the first merge."""
        layers = _list_layers(self._versions.newest())
        if len(layers) > 1:
            return self._combine(self._read(layers))
        return self._read(layers) if layers else None

    def _due_for_folding(self, layers: list[str]) -> list[str]:
        """Return the layers to compact.

        Selects the longest run of at least ``fold_from`` newest layers in which the oldest is at most twice
        the combined size of the others.
        """
        sizes = (
            [(self._folder / name).size() for name in layers]
            if len(layers) >= self._fold_from
            else []
        )
        eligible_lengths = [
            n
            for n in range(self._fold_from, len(sizes) + 1)
            if sizes[n - 1] <= 2 * sum(sizes[: n - 1])
        ]
        return layers[: max(eligible_lengths, default=0)]

    def _read(self, layers: list[str]) -> DataFrame:
        return self._spark.read.parquet(
            *(escape_glob(f"{self._folder / name}/rows") for name in layers)
        )


def _list_layers(version: Version | None) -> list[str]:
    """Return the names of the layers that make up the table as of ``version``, newest first."""
    return [version.path.name, *version.note["layers"]] if version else []
