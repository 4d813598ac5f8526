"""A minimal perfect hash table mapping byte strings to integers."""

from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHashTable:
    """Store ``n`` keys in exactly ``n`` slots using the hash-and-displace algorithm.

    The first hash assigns the keys to ``n`` buckets. A multi-key bucket stores the seed of a second hash that maps
    all its keys to free slots. A single-key bucket stores the bitwise complement of its slot, to distinguish it from
    a seed. A lookup takes at most two hashes and one comparison.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        self._size = size = len(entries)
        buckets: list[list[bytes]] = [[] for _ in range(size)]
        for key in entries:
            buckets[xxh3_64_intdigest(key) % size].append(key)

        self._seeds = [0] * size
        self._keys: list[bytes | None] = [None] * size
        free_slots = (slot for slot, key in enumerate(self._keys) if key is None)
        for bucket_index, keys in sorted(
            enumerate(buckets), key=lambda bucket: -len(bucket[1])
        ):
            if keys:
                self._seeds[bucket_index] = (
                    self._fitting_seed(keys) if len(keys) > 1 else ~next(free_slots)
                )
            for key in keys:
                self._keys[self.slot(key)] = key
        self._values = [entries[key] for key in self._keys]

    def slot(self, key: bytes) -> int:
        seed = self._seeds[xxh3_64_intdigest(key) % self._size]
        return ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self._size

    def get(self, key: bytes) -> int | None:
        slot = self.slot(key)
        return self._values[slot] if self._keys[slot] == key else None

    def _fitting_seed(self, keys: list[bytes]) -> int:
        for seed in count(1):
            slots = {xxh3_64_intdigest(key, seed) % self._size for key in keys}
            if len(slots) == len(keys) and all(
                self._keys[slot] is None for slot in slots
            ):
                return seed
