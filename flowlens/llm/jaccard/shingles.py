"""Convert texts to sorted sets of 64-bit shingle hashes and derive overlap bounds from a Jaccard threshold."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from flowlens.llm.numerics import ceil_fraction_of, splitmix64
from flowlens.llm.texts import Tokens, sorted_unique


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``."""

    words: int
    threshold: Fraction

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        tokens = Tokens(pc.ascii_lower(texts))
        hashes = np.fromiter(
            map(xxh3_64_intdigest, tokens.distinct.cast(pa.binary()).to_pylist()),
            np.uint64,
        )
        # Zero-pad each text so that a text shorter than the shingle size yields a single padded shingle.
        padded = np.zeros(len(tokens.codes) + (len(texts) + 1) * self.words, np.uint64)
        padded[np.arange(len(tokens.codes)) + tokens.owners * self.words] = hashes[
            tokens.codes
        ]
        shingles = np.zeros_like(padded[: -self.words])
        for offset in range(self.words):
            shingles = splitmix64(shingles + padded[offset : offset - self.words])
        starts = np.cumulative_sum(tokens.counts + self.words, include_initial=True)[
            :-1
        ]
        ends = starts + np.maximum(tokens.counts - self.words + 1, tokens.counts > 0)
        return [
            sorted_unique(shingles[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap that a set of this size needs to match any other set."""
        return ceil_fraction_of(self.threshold, size)

    def required_overlap(
        self, size: int, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the minimum overlap that two sets of these sizes need to match."""
        return ceil_fraction_of(
            self.threshold / (1 + self.threshold), size + other_size
        )


def digest(shingles: np.ndarray) -> bytes:
    return xxh3_128_digest(shingles.tobytes())


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array using binary search, or -1 if it is missing."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_array, values)
    return np.where(sorted_array.take(indices, mode="clip") == values, indices, -1)
