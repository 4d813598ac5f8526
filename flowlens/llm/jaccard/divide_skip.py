"""T-occurrence search over one shard's posting lists, using DivideSkip (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from flowlens.llm.jaccard.shingles import find_sorted_indices

# The cost of probing a list relative to merging it, which determines how many lists are treated as long.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Map each shingle to a sorted posting list of the ids of the sets that contain it."""

    def __init__(self, shingle_sets: Sequence[np.ndarray]):
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles, kind="stable")
        postings = np.repeat(
            np.arange(len(shingle_sets)), list(map(len, shingle_sets))
        )[order]
        self._shingles, self._starts, self._lengths = np.unique(
            shingles[order], return_index=True, return_counts=True
        )
        self._postings = memoryview(postings)
        self._n_sets = len(shingle_sets)
        # Flatten all posting lists into one sorted array so that a single call can search many of them.
        self._entries = (
            np.repeat(np.arange(len(self._shingles)) * len(shingle_sets), self._lengths)
            + postings
        )

    def occurring(
        self, query: np.ndarray, min_count: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the id and exact count of each candidate set in at least ``min_count`` of the query's posting lists.

        The caller may clear flags in ``candidate_mask`` between results.
        """
        list_ids = find_sorted_indices(self._shingles, query)
        list_ids = list_ids[list_ids >= 0]
        if len(list_ids) < min_count:
            return
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        n_long = min(
            min_count - 1,
            int(min_count / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)),
        )
        long_list_offsets = np.sort(list_ids[:n_long]) * self._n_sets
        short_list_ids = list_ids[n_long:]
        bounds = zip(
            self._starts[short_list_ids].tolist(),
            self._lengths[short_list_ids].tolist(),
            strict=True,
        )
        short_lists = [
            self._postings[start : start + length] for start, length in bounds
        ]
        for set_id, count in merge_skip(
            short_lists, min_count - n_long, candidate_mask
        ):
            count += np.count_nonzero(
                find_sorted_indices(self._entries, long_list_offsets + set_id) >= 0
            )
            if count >= min_count:
                yield set_id, count


def merge_skip(
    posting_lists: Sequence[Sequence[int]], min_count: int, candidate_mask: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield each id flagged in ``candidate_mask`` that occurs in at least ``min_count`` sorted lists, with its count.

    A heap holds the head of each list. No id below the ``min_count``-th smallest head can reach ``min_count``,
    so lists with smaller heads skip ahead to it using binary search.
    """
    heap = [
        (postings[0], list_index) for list_index, postings in enumerate(posting_lists)
    ]
    heapify(heap)
    while len(heap) >= min_count:
        heads = [heappop(heap) for _ in range(min_count)]
        set_id = heads[-1][0]
        while heap and heap[0][0] == set_id:
            heads.append(heappop(heap))
        if heads[0][0] == set_id:
            if candidate_mask[set_id]:
                yield set_id, len(heads)
            set_id += 1
        if not candidate_mask[set_id:].any():
            return
        set_id += int(candidate_mask[set_id:].argmax())
        for _, list_index in heads:
            postings = posting_lists[list_index]
            if postings[-1] >= set_id:
                heappush(heap, (postings[bisect_left(postings, set_id)], list_index))
