"""The search index, partitioned into shards of a few hundred documents that fit in a task's memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowlens.llm.jaccard.divide_skip import InvertedIndex
from flowlens.llm.jaccard.rarity import CommonShingles
from flowlens.llm.jaccard.shingles import SimilaritySettings, digest
from flowlens.llm.texts import iter_text_blocks

SHARD_DOCS = 256


class Shard:
    """Documents with ``shingles`` and ``n_shared``, indexed for search."""

    def __init__(self, docs: pa.Table, likeness: SimilaritySettings):
        self.sets = unpack_shingle_sets(docs)
        self.n_shared = docs["n_shared"].to_numpy()
        self.sizes = np.array(list(map(len, self.sets)))
        self._index = InvertedIndex(self.sets)
        self._likeness = likeness

    def partners(
        self, query: np.ndarray, n_shared: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the index and overlap of each candidate document that matches the query.

        ``candidate_mask`` is modified in place, and the caller may clear more entries during iteration.
        """
        required_overlap = self._likeness.required_overlap(len(query), self.sizes)
        candidate_mask &= required_overlap <= np.minimum(self.n_shared, n_shared)
        if candidate_mask.any():
            for idx, overlap in self._index.occurring(
                query, required_overlap[candidate_mask].min(), candidate_mask
            ):
                if overlap >= required_overlap[idx]:
                    yield idx, overlap


def unpack_shingle_sets(docs: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(shingles, np.uint64) for shingles in docs["shingles"].to_pylist()
    ]


def build_shards(
    candidates: DataFrame,
    common: CommonShingles,
    likeness: SimilaritySettings,
    shard_size: int,
) -> DataFrame:
    """Partition documents into shards and compute the connected components within each shard.

    Near-duplicates usually have the same minimum hash, so sorting by it tends to co-locate them in one shard. The
    result has each document's ``shard``, its shard-local ``component``, its ``shingles`` and its full ``prefix``.
    """

    def iter_shard_rows(docs: pa.RecordBatch) -> Iterator[dict]:
        rows = docs.select(["doc_id", "digest", "n_shared", "prefix"]).to_pylist()
        for row, shingles in zip(
            rows, likeness.shingle_sets(docs["text"]), strict=True
        ):
            if row.pop("digest") == digest(shingles):
                tail = common.rarest_first(shingles).view(np.int64)
                row["prefix"] += tail[
                    : max(0, len(tail) - likeness.least_overlap(len(shingles)) + 1)
                ].tolist()
                yield {
                    **row,
                    "n_shingles": len(shingles),
                    "shingles": shingles.tobytes(),
                }

    def build_partition_shards(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            for start in range(0, block.num_rows, shard_size):
                if rows := list(iter_shard_rows(block.slice(start, shard_size))):
                    docs = pa.Table.from_pylist(rows)
                    components = _merge_shard_components(
                        Shard(docs, likeness), docs["doc_id"].to_numpy().copy()
                    )
                    docs = docs.append_column(
                        "shard", pa.repeat(docs["doc_id"][0], len(rows))
                    )
                    yield from docs.append_column(
                        "component", [components]
                    ).to_batches()

    sorted_candidates = candidates.repartitionByRange(
        "anchor", "doc_id"
    ).sortWithinPartitions("anchor", "doc_id")
    return sorted_candidates.mapInArrow(
        build_partition_shards,
        "doc_id long, n_shared long, prefix array<long>, n_shingles long, shingles binary, shard long, component long",
    )


def _merge_shard_components(shard: Shard, components: np.ndarray) -> np.ndarray:
    for query_idx, query in enumerate(shard.sets):
        candidate_mask = components != components[query_idx]
        candidate_mask[query_idx:] = False
        for match_idx, _ in shard.partners(
            query, shard.n_shared[query_idx], candidate_mask
        ):
            target_component, source_component = sorted(
                components[[query_idx, match_idx]]
            )
            components[components == source_component] = target_component
            candidate_mask &= components != target_component
    return components
