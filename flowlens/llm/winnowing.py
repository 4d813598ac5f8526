"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, 2003).

Compute a rolling hash of each character n-gram of length ``gram``, then keep the minimum hash and its position in
each sliding window of ``window`` hashes. A common substring of at least ``gram + window - 1`` characters guarantees
a shared hash within it, while substrings shorter than ``gram`` never match. Whitespace and case are ignored.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_union,
    coalesce,
    element_at,
    lit,
    size,
    struct,
    transform,
    try_divide,
)

from flowlens.errors import require_positive
from flowlens.llm.numerics import splitmix64
from flowlens.llm.texts import to_list_array, apply_text_function, map_characters

GRAM_SIZE = 20
WINDOW_SIZE = 31

_HASH_BASE = 0x9E3779B97F4A7C15
_IGNORED = 0


def with_fingerprints(
    docs: DataFrame, gram: int = GRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``."""
    return docs.withColumn("fingerprint", fingerprint("text", gram, window))


def fingerprint(text: str, gram: int = GRAM_SIZE, window: int = WINDOW_SIZE) -> Column:
    """Return a text column's selected n-gram ``hashes`` and their start ``positions`` in code points.

    Text shorter than ``gram`` is treated as one n-gram, and fewer than ``window`` n-grams as one window. Null,
    empty or blank text produces no hashes.
    """
    require_positive(gram, "characters in a gram")
    require_positive(window, "grams in a window")

    def winnow(texts: pa.Array) -> tuple:
        char_codes, lengths = map_characters(texts, _encode_character)
        hasher = RollingHash(gram, lengths.max())
        hashes, positions = [], []
        for doc_codes in np.split(char_codes, np.cumsum(lengths)[:-1]):
            char_positions = np.flatnonzero(doc_codes != _IGNORED)
            ngram_hashes = hasher.of(doc_codes[char_positions])
            min_indices = rightmost_minima(ngram_hashes, window)
            hashes.append(ngram_hashes[min_indices])
            positions.append(char_positions[min_indices])
        counts = list(map(len, hashes))
        return to_list_array(np.concatenate(hashes), counts), to_list_array(
            np.concatenate(positions).astype(np.int32), counts
        )

    return apply_text_function(
        winnow, "hashes array<bigint>, positions array<int>", text
    )


def resemblance(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    return coalesce(
        try_divide(
            intersection_size, size(array_union(left["hashes"], right["hashes"]))
        ),
        lit(1.0),
    )


def matches(left: Column, right: Column) -> Column:
    """Return the first position of each shared hash in the ``left`` and ``right`` texts."""

    def get_first_position(fingerprint_col: Column, shared_hash: Column) -> Column:
        return element_at(
            fingerprint_col["positions"],
            array_position(fingerprint_col["hashes"], shared_hash).cast("int"),
        )

    return transform(
        array_intersect(left["hashes"], right["hashes"]),
        lambda h: struct(
            get_first_position(left, h).alias("left"),
            get_first_position(right, h).alias("right"),
        ),
    )


class RollingHash:
    """Polynomial rolling hash modulo 2**64, computed for all n-grams as differences of prefix sums."""

    def __init__(self, gram: int, max_length: int):
        self._gram = gram
        self._powers = np.cumprod(np.full(max_length, _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(max_length, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def of(self, char_codes: np.ndarray) -> np.ndarray:
        gram = max(1, min(self._gram, len(char_codes)))
        prefix_sums = np.cumulative_sum(
            char_codes.astype(np.uint64) * self._powers[: len(char_codes)],
            include_initial=True,
        )
        ngram_sums = prefix_sums[gram:] - prefix_sums[:-gram]
        return splitmix64(ngram_sums * self._inverse_powers[: len(ngram_sums)]).view(
            np.int64
        )


def rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of the sliding-window minima, taking the rightmost on ties.

    Each pass merges the minima of two half-width spans, so only log2(window) passes are needed.
    """
    indices = np.arange(len(hashes), dtype=np.int32)
    span = 1
    window = min(window, len(hashes))
    while span < window:
        shift = min(span, window - span)
        right_is_min = hashes[shift:] <= hashes[:-shift]
        indices = np.maximum(indices[:-shift], indices[shift:] * right_is_min)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        span += shift
    return np.concatenate([indices[:1], indices[1:][indices[1:] != indices[:-1]]])


def _encode_character(character: str) -> int:
    return _IGNORED if character.isspace() else ord(character.lower()[0]) + 1
