"""Prefix filtering: find the documents that can have a match and the shingles to use as their join keys.

With all shingles sorted by ascending frequency, two sets that share T shingles must share one in their prefixes,
which exclude the last T - 1 shingles of each set. Most documents have only unique shingles there and are pruned.

Counting frequencies is the join's only large shuffle. It sends 32 bits per shingle, packed into one row per text
block and bucket. Shingles that collide on bucket and bits are counted together, which can only add candidates. Common
shingles would skew their buckets, so they are identified up front, salted and replaced with a zero sentinel.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from flowlens.llm.jaccard.shingles import (
    SimilaritySettings,
    digest,
    find_sorted_indices,
)
from flowlens.llm.numerics import splitmix64
from flowlens.llm.texts import to_list_array, release_memory, iter_text_blocks

SHINGLES_PER_BUCKET = 1_000_000
# Common shingles beyond this limit are counted in their buckets like any other shingle.
MAX_COMMON = 500_000

_MIN_COMMON_DOCS_PER_BLOCK = 4
_ANONYMOUS = 0
_ID_PRIME = 2_147_483_647
_ID_FACTOR = 1_583_458_089


class CommonShingles(NamedTuple):
    """High-frequency shingles, sorted by hash, with their approximate document counts."""

    hashes: np.ndarray
    counts: np.ndarray

    def rarest_first(self, shingles: np.ndarray) -> np.ndarray:
        """Return a set's common shingles by ascending frequency. They rank after all its other shingles."""
        indices = find_sorted_indices(self.hashes, shingles)
        indices = indices[indices >= 0]
        return self.hashes[indices[np.argsort(self.counts[indices], kind="stable")]]


def profile_shingles(texts: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    """Compute each row's ``n_shingles``, shingle set ``digest`` and minimum hash (``anchor``).

    The first row of each block also lists the shingles that are ``common`` in the block, and their ``counts``.
    """

    def profile_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            sets = likeness.shingle_sets(block["text"])
            shingles, counts = np.unique(
                np.concatenate(sets).view(np.int64), return_counts=True
            )
            common_indices = np.flatnonzero(counts >= _MIN_COMMON_DOCS_PER_BLOCK)
            list_lengths = [len(common_indices)] + [0] * (len(sets) - 1)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": list(map(len, sets)),
                    "digest": list(map(digest, sets)),
                    "anchor": np.array(
                        [shingle_set[:1].sum() for shingle_set in sets]
                    ).view(np.int64),
                    "common": to_list_array(shingles[common_indices], list_lengths),
                    "counts": to_list_array(counts[common_indices], list_lengths),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, anchor long, common array<long>, counts array<long>"
    return texts.mapInArrow(profile_partition, schema)


def collect_common_shingles(profiles: DataFrame) -> CommonShingles:
    totals = (
        profiles.selectExpr("inline(arrays_zip(common, counts))")
        .groupBy("common")
        .agg(F.sum("counts").alias("n"))
    )
    most_common = totals.orderBy(desc("n"), "common").limit(MAX_COMMON).toArrow()
    hashes = most_common["common"].to_numpy().view(np.uint64)
    return CommonShingles(
        np.sort(hashes), most_common["n"].to_numpy()[np.argsort(hashes)]
    )


def find_candidate_prefixes(
    texts: DataFrame,
    sizes: DataFrame,
    total_shingles: int,
    common: CommonShingles,
    likeness: SimilaritySettings,
) -> DataFrame:
    """Return the documents in ``sizes`` (``doc_id``, ``n_shingles``) that overlap enough with the rest of the corpus.

    ``n_shared`` is an upper bound on a document's overlap with any other. ``prefix`` has a key for each shared
    shingle in its prefix, excluding common shingles, in ascending order of frequency.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, total_shingles // SHINGLES_PER_BUCKET)

    def bucket_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            sets = likeness.shingle_sets(block["text"])
            shingles = np.concatenate(sets)
            doc_ids = np.repeat(block["doc_id"].to_numpy(), list(map(len, sets)))
            is_common = find_sorted_indices(common.hashes, shingles) >= 0
            buckets = (
                splitmix64(shingles + doc_ids.view(np.uint64) * is_common) % n_buckets
            )
            bits = np.where(is_common, _ANONYMOUS, shingles.astype(np.uint32) | 1)
            yield from _pack_buckets(buckets, owners=doc_ids, bits=bits).to_batches()

    def count_shared_shingles(packed: pa.Table) -> pa.Table:
        release_memory()
        doc_ids = _unpack_arrays(packed["owners"], np.int64)
        bits = _unpack_arrays(packed["bits"], np.uint32)
        _, codes, counts = np.unique(bits, return_inverse=True, return_counts=True)
        counts = np.where(
            bits == _ANONYMOUS, np.iinfo(np.uint32).max, counts.astype(np.uint32)[codes]
        )
        doc_ids = doc_ids[counts > 1]
        bits = bits[counts > 1]
        counts = counts[counts > 1]
        keys = np.where(
            bits == _ANONYMOUS,
            _ANONYMOUS,
            np.int64(packed["bucket"][0].as_py() << 32) | bits,
        )
        return _pack_buckets(
            _assign_bucket(doc_ids, n_buckets), owners=doc_ids, keys=keys, counts=counts
        )

    def build_prefixes(packed: pa.Table, docs: pa.Table) -> pa.Table:
        key_doc_ids, keys = _unpack_arrays(packed["owners"], np.int64), _unpack_arrays(
            packed["keys"], np.int64
        )
        order = np.lexsort(
            (keys, _unpack_arrays(packed["counts"], np.uint32), key_doc_ids)
        )
        key_doc_ids, keys, doc_ids = (
            key_doc_ids[order],
            keys[order],
            docs["doc_id"].to_numpy(),
        )
        starts = np.searchsorted(key_doc_ids, doc_ids)
        ends = np.searchsorted(key_doc_ids, doc_ids, "right")
        prefix_ends = ends - likeness.least_overlap(docs["n_shingles"].to_numpy()) + 1
        candidates = np.flatnonzero(prefix_ends > starts)
        prefixes = [keys[starts[idx] : prefix_ends[idx]] for idx in candidates]
        prefix_keys = pa.array(
            [prefix[prefix != _ANONYMOUS] for prefix in prefixes], pa.list_(pa.int64())
        )
        return pa.table(
            {
                "doc_id": doc_ids[candidates],
                "n_shared": (ends - starts)[candidates],
                "prefix": prefix_keys,
            }
        )

    bucketed_shingles = texts.mapInArrow(
        bucket_shingles, "bucket long, owners binary, bits binary"
    )
    counts_schema = "bucket long, owners binary, keys binary, counts binary"
    shared = (
        bucketed_shingles.groupBy("bucket")
        .applyInArrow(count_shared_shingles, counts_schema)
        .groupBy("bucket")
    )
    doc_buckets = sizes.select(
        _assign_bucket(col("doc_id"), n_buckets).alias("bucket"), "doc_id", "n_shingles"
    ).groupBy("bucket")
    return shared.cogroup(doc_buckets).applyInArrow(
        build_prefixes, "doc_id long, n_shared long, prefix array<long>"
    )


def _assign_bucket(doc_ids: np.ndarray | Column, n_buckets: int) -> np.ndarray | Column:
    """Return the bucket that collects each document's counts, using a hash that is identical in NumPy and Spark."""
    return (doc_ids % _ID_PRIME + _ID_PRIME) * _ID_FACTOR % _ID_PRIME % n_buckets


def _pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per bucket, with its values from each column packed as bytes."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    bounds = np.flatnonzero(np.diff(buckets, prepend=-1, append=-2))
    packed = {"bucket": buckets[bounds[:-1]]}
    for name, values in columns.items():
        buffers = [
            None,
            pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
            pa.py_buffer(values[order]),
        ]
        packed[name] = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
    return pa.table(packed)


def _unpack_arrays(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
