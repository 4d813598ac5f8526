"""Language-independent feature extraction for the lines in a block of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowlens.llm.texts import CharacterCounts, Tokens, distinct_pairs, safe_ratio

N_FEATURES = 15

_SHORT_WORD_LENGTH = 3
_SENTENCE_ENDS = list(".!?:\"'”»)。！？")


class Lines(NamedTuple):
    """The parent text index, 0-based line number, length and features of each non-blank line in a block."""

    owners: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        line_lists = pc.split_pattern(texts, "\n")
        trimmed = pc.utf8_trim_whitespace(line_lists.flatten())
        non_blank_indices = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
        lines = trimmed.take(non_blank_indices)
        text_indices = pc.list_parent_indices(line_lists).to_numpy()[non_blank_indices]
        line_numbers = non_blank_indices - line_lists.offsets.to_numpy()[text_indices]
        features = np.column_stack(
            [
                *_extract_character_features(lines),
                *_extract_word_features(lines),
                _is_duplicate_line(lines, text_indices),
            ]
        )
        return cls(
            text_indices, line_numbers, pc.utf8_length(lines).to_numpy(), features
        )


def _extract_character_features(lines: pa.Array) -> list[np.ndarray]:
    counts = CharacterCounts.of(lines)
    length = sum(counts)
    return [
        np.log1p(length) / 5,
        safe_ratio(counts.upper, counts.upper + counts.lower + 2),
        safe_ratio(counts.digit, length),
        safe_ratio(counts.punctuation, length),
        np.sqrt(safe_ratio(counts.emphasis, length)),
        np.sqrt(safe_ratio(counts.symbol, length)),
        pc.utf8_is_upper(pc.utf8_slice_codeunits(lines, 0, 1)).to_numpy(
            zero_copy_only=False
        ),
        pc.is_in(pc.utf8_slice_codeunits(lines, -1), pa.array(_SENTENCE_ENDS)).to_numpy(
            zero_copy_only=False
        ),
    ]


def _extract_word_features(lines: pa.Array) -> list[np.ndarray]:
    tokens = Tokens(lines)
    lengths = pc.utf8_length(tokens.distinct).to_numpy()[tokens.codes]
    is_word = pc.match_substring_regex(tokens.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )[tokens.codes]
    is_consecutive_repeat = (np.diff(tokens.codes, prepend=-1) == 0) & (
        np.diff(tokens.owners, prepend=-1) == 0
    )
    n_distinct = np.bincount(
        distinct_pairs(tokens.owners, tokens.codes)[0], minlength=len(lines)
    )
    return [
        safe_ratio(1, tokens.counts),
        np.log1p(safe_ratio(tokens.total(lengths), tokens.counts)) / 2,
        safe_ratio(tokens.total(~is_word), tokens.counts),
        safe_ratio(
            tokens.total(is_word & (lengths <= _SHORT_WORD_LENGTH)), tokens.counts
        ),
        safe_ratio(tokens.total(is_consecutive_repeat), tokens.counts),
        1 - safe_ratio(n_distinct, tokens.counts),
    ]


def _is_duplicate_line(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Flag each line that duplicates an earlier line in the same text."""
    _, first_indices = np.unique(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    return np.bincount(first_indices, minlength=len(lines)) == 0
