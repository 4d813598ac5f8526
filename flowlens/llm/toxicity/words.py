"""Tokenize a batch of texts and normalise obfuscated spellings."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from flowlens.llm.texts import Tokens, to_list_array, distinct_pairs

# A stem is a fixed-length prefix of a longer word, marked with a trailing hyphen.
STEM_LENGTHS = (4, 5, 7)

_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_EDGE_PUNCTUATION = r"^[^\pL\pN$@]+|[^\pL\pM\pN]+$"
_REPEATED_LETTERS = "|".join(letter * 3 for letter in "abcdefghijklmnopqrstuvwxyz")
_OBFUSCATION_PATTERN = (
    rf"\pL[^\pL\pM'’-]+\pL|^[0-9$@]\pL\pL|\pL\pL[0-9]$|^\pL-\pL-\pL|{_REPEATED_LETTERS}"
)


class NormalisedWords:
    """Normalised spellings (``plain``) and obfuscation flags (``disguised``), both indexed by token code."""

    def __init__(self, texts: pa.Array):
        self.tokens = Tokens(texts)
        stripped = pc.replace_substring_regex(
            pc.utf8_lower(self.tokens.distinct), _EDGE_PUNCTUATION, ""
        )
        is_obfuscated = pc.match_substring_regex(stripped, _OBFUSCATION_PATTERN)
        deobfuscated = pa.array(
            map(_deobfuscate, stripped.filter(is_obfuscated).to_pylist()), stripped.type
        )
        self.plain: pa.Array = pc.replace_with_mask(
            stripped, is_obfuscated, deobfuscated
        )
        self.disguised: np.ndarray = is_obfuscated.to_numpy(zero_copy_only=False)

    def stems(self) -> list[pa.Array]:
        """Return one array of stems per stem length, with null where the normalised word is too short."""
        lengths = pc.utf8_length(self.plain)
        return [
            pc.if_else(
                pc.greater(lengths, length),
                pc.utf8_replace_slice(self.plain, length, 1 << 31, "-"),
                None,
            )
            for length in STEM_LENGTHS
        ]

    def terms(self) -> pa.ListArray:
        """Return the distinct words and stems of each text."""
        term_arrays = [self.plain, *self.stems()]
        encoded = pa.concat_arrays(term_arrays).dictionary_encode()
        doc_indices, word_codes = distinct_pairs(self.tokens.owners, self.tokens.codes)
        term_codes = (
            encoded.indices.fill_null(-1)
            .to_numpy()
            .reshape(len(term_arrays), len(self.plain))[:, word_codes]
        )
        doc_indices, term_codes = distinct_pairs(
            np.broadcast_to(doc_indices, term_codes.shape)[term_codes >= 0],
            term_codes[term_codes >= 0],
        )
        return to_list_array(
            encoded.dictionary.take(term_codes),
            np.bincount(doc_indices, minlength=len(self.tokens.counts)),
        )


def _deobfuscate(word: str) -> str:
    """Normalise leetspeak, separators and repeated letters: '1d10t', 'i.d.i.o.t' and 'idiooot' become 'idiot'."""
    return regex.sub(
        r"(.)\1{2,}",
        r"\1",
        regex.sub(r"[^\pL\pM]", "", word.translate(_LEETSPEAK_TABLE)),
    )
