"""A byte-level BPE vocabulary and encoder for individual texts."""

import base64
import hashlib
from array import array
from collections.abc import Callable, Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import regex

from flowlens.errors import ArtifactError
from flowlens.llm.bpe.perfect_hash import PerfectHashTable
from flowlens.llm.bpe.pre_tokens import SPLIT_PATTERN, pre_tokenize

_MAX_CACHE_SIZE = 600_000


class Vocabulary:
    """Tokens ordered by rank. A token's rank is also its id, and lower-ranked merges are applied first."""

    def __init__(
        self, ranks: Mapping[bytes, int], name: str, split_pattern: str = SPLIT_PATTERN
    ):
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([b]) not in ranks for b in range(256)
        ):
            raise ArtifactError(
                f"{name} must hold all 256 bytes and number its tokens from 0 without gaps."
            )
        self.tokens = sorted(ranks, key=ranks.get)
        content_hash = hashlib.sha256(repr((split_pattern, self.tokens)).encode())
        self.version = f"{name}@{content_hash.hexdigest()[:12]}"
        self._split = regex.compile(split_pattern)
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._ranks = PerfectHashTable(ranks)

    @classmethod
    def load(cls, path: str, split_pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines},
            Path(path).stem,
            split_pattern,
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids."""
        return np.frombuffer(
            b"".join(
                map(self._packed_ids.__getitem__, pre_tokenize(self._split, text))
            ),
            np.int32,
        )

    @cached_property
    def _packed_ids(self) -> "_Memo":
        return _Memo(
            lambda pre_token: array("i", self._ids_of(pre_token.encode())).tobytes()
        )

    @cached_property
    def _pair_ranks(self) -> "_Memo":
        return _Memo(
            lambda pair: self._ranks.get(self.tokens[pair[0]] + self.tokens[pair[1]])
        )

    def _ids_of(self, pre_token: bytes) -> list[int]:
        rank = self._ranks.get(pre_token)
        return self._merged(pre_token) if rank is None else [rank]

    def _merged(self, pre_token: bytes) -> list[int]:
        """Merge adjacent tokens, lowest rank first with ties broken left to right, in O(n log n) for n bytes.

        The tokens form a doubly linked list indexed by byte offset. The heap stores each candidate merge as a single
        integer, ``rank * size + offset``. Stale entries are discarded when popped.
        """
        size = len(pre_token)
        pair_ranks = self._pair_ranks
        ids = [self._byte_ids[byte] for byte in pre_token]
        next_offsets = list(range(1, size + 1))
        prev_offsets = list(range(-1, size))
        merge_ranks = [*map(pair_ranks.__getitem__, pairwise(ids)), None]
        heap = [
            rank * size + offset
            for offset, rank in enumerate(merge_ranks)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, offset = divmod(heappop(heap), size)
            if merge_ranks[offset] != rank:
                continue
            left = prev_offsets[offset]
            removed = next_offsets[offset]
            next_offsets[offset] = right = next_offsets[removed]
            ids[offset], prev_offsets[right] = rank, offset
            ids[removed] = merge_ranks[removed] = merge_ranks[offset] = None
            if left >= 0:
                merge_ranks[left] = merge_rank = pair_ranks[ids[left], rank]
                if merge_rank is not None:
                    heappush(heap, merge_rank * size + left)
            if right < size:
                merge_ranks[offset] = merge_rank = pair_ranks[rank, ids[right]]
                if merge_rank is not None:
                    heappush(heap, merge_rank * size + offset)
        return [token_id for token_id in ids if token_id is not None]

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not isinstance(value, _Memo)
        }


class _Memo(dict):
    """A per-task cache of function results, cleared when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: object) -> object:
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        self[key] = result = self._function(key)
        return result
