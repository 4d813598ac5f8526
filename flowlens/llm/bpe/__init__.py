"""Byte-level BPE encoding and decoding, without a shuffle.

Pre-tokens are looked up in a minimal perfect hash table. BPE merges run only on those not in the vocabulary.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from flowlens.llm.bpe.vocabulary import Vocabulary
from flowlens.llm.texts import (
    BLOCK_BYTES,
    to_list_array,
    iter_block_slices,
    with_computed_columns,
)


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. Null or empty text has no tokens; special tokens are encoded as plain text."""

    def encode(texts: pa.Array) -> tuple:
        ids = [vocabulary.encode(text) for text in texts.to_pylist()]
        counts = list(map(len, ids))
        return to_list_array(np.concatenate(ids), counts), counts

    return with_computed_columns(docs, encode, "token_ids array<int>, n_tokens bigint")


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add only ``n_tokens``, which avoids transferring the token ids from Python to the JVM."""

    def count_tokens(texts: pa.Array) -> list:
        return [[len(vocabulary.encode(text)) for text in texts.to_pylist()]]

    return with_computed_columns(docs, count_tokens, "n_tokens bigint")


def decode_token_ids(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Return null if the array is null or contains a null or unknown id."""
    tokens = pa.array([*vocabulary.tokens, None], pa.binary())
    unknown_id = len(vocabulary.tokens)

    def decode_block(id_lists: pa.Array, counts: np.ndarray) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        return pc.if_else(
            id_lists.is_valid(),
            pc.binary_join(to_list_array(token_bytes, counts), b""),
            None,
        )

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        blocks = [
            decode_block(id_lists[row_slice], counts[row_slice])
            for row_slice in iter_block_slices(counts, BLOCK_BYTES // 4)
        ]
        return pa.chunked_array(blocks, pa.binary()).combine_chunks()

    return decode(token_ids)
