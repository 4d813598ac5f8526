"""Utilities for applying vectorised functions to text columns in blocks of a few megabytes."""

import ctypes
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline_outer,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from flowlens.functions.sql import quoted

BLOCK_BYTES = 3 << 20
# Spark's default Arrow batches are twenty times the block size, and it keeps several off-heap copies of each.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES)}

# Maps a block of texts to a sequence of output columns, each with one row per text.
TextFunction = Callable[[pa.Array], Sequence]


def sanitise_text(text_col: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(quoted(text_col)).cast("string"), lit("")))


def iter_block_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices. A slice may exceed ``limit``, but by less than its last item's size."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def release_memory() -> None:
    """Release unused memory to the OS. Python workers outlive their tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks by the size of their ``text`` column. Individual texts are never split."""
    for batch in batches:
        for block_slice in iter_block_slices(
            pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
        ):
            yield batch[block_slice]
    release_memory()


def apply_text_function(
    function: TextFunction, schema: str, text_col: str = "text"
) -> Column:
    """Apply a text function and return its output as a struct column. Multiple such columns share one Python worker."""
    result_type = StructType.fromDDL(schema)

    @arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            _apply_by_block(function, result_type, texts), to_arrow_type(result_type)
        ).combine_chunks()

    return process_batch(sanitise_text(text_col))


def with_computed_columns(
    docs: DataFrame, function: TextFunction, schema: str
) -> DataFrame:
    """Add a text function's output columns, replacing any with the same names. Results are streamed block by block."""
    result_type = StructType.fromDDL(schema)

    @arrow_udf(result_type)
    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from _apply_by_block(function, result_type, texts)

    passthrough_cols = [
        quoted(name) for name in docs.columns if name.lower() not in result_type.names
    ]
    # Use a generator instead of a projection so that a downstream filter does not evaluate the UDF a second time.
    return docs.select(
        *passthrough_cols, inline_outer(array(process_partition(sanitise_text())))
    )


def _apply_by_block(
    function: TextFunction, result_type: StructType, texts: pa.Array
) -> Iterator[pa.Array]:
    fields = list(to_arrow_type(result_type))
    for block_slice in iter_block_slices(
        pc.binary_length(texts).to_numpy(), BLOCK_BYTES
    ):
        columns = zip(function(texts[block_slice]), fields, strict=True)
        yield pa.StructArray.from_arrays(
            [pa.array(column, field.type) for column, field in columns], fields=fields
        )
    release_memory()


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    """Build a list array by splitting ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


class Tokens:
    """Dictionary-encoded tokens from a block of texts, split on ASCII whitespace.

    Token ``i`` is ``distinct[codes[i]]`` and belongs to text ``owners[i]``. Expensive operations run once per
    distinct token, and the results are looked up by code.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        is_non_empty = (
            pc.binary_length(encoded.dictionary).to_numpy()[encoded.indices.to_numpy()]
            > 0
        )
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()[is_non_empty]
        self.owners: np.ndarray = pc.list_parent_indices(token_lists).to_numpy()[
            is_non_empty
        ]
        self.counts: np.ndarray = np.bincount(self.owners, minlength=len(texts))

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum the per-token values for each text."""
        return np.bincount(self.owners, token_values, len(self.counts))


def distinct_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, code) pairs as two arrays."""
    packed_pairs = sorted_unique(text_indices.astype(np.int64) << 32 | codes)
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``values``. Avoids ``np.unique``, whose hash table is several times slower on integers."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def map_characters(
    texts: pa.Array, mapper: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Map each character with ``mapper``, returning the flattened results and each text's character count."""
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.int32
    )
    lookup_table = np.zeros(code_points.max(initial=0) + 1, np.int32)
    lookup_table[code_points] = 1
    distinct_code_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_code_points] = [
        mapper(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup_table[code_points], pc.utf8_length(texts).to_numpy()


class CharacterCounts(NamedTuple):
    """Counts by character class for each text in a block. Uncased letters count as lowercase."""

    lower: np.ndarray
    upper: np.ndarray
    digit: np.ndarray
    space: np.ndarray
    punctuation: np.ndarray
    emphasis: np.ndarray
    symbol: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "CharacterCounts":
        n_classes = len(cls._fields)
        bin_indices, lengths = map_characters(
            texts, lambda character: cls._fields.index(_classify_character(character))
        )
        bin_indices += np.repeat(
            np.arange(len(texts), dtype=np.int32) * n_classes, lengths
        )
        return cls(
            *np.bincount(bin_indices, minlength=len(texts) * n_classes)
            .reshape(-1, n_classes)
            .T
        )


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "upper" if category == "Lu" else "lower"
    if category[0] == "N":
        return "digit"
    if character.isspace():
        return "space"
    if character in "!?¡¿！？":
        return "emphasis"
    return "punctuation" if character in ".,;:'\"()-–—‘’“”«»。，、" else "symbol"


def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide two counts, clamping the denominator to at least 1 so that 0 / 0 returns 0."""
    return numerator / np.maximum(denominator, 1)
