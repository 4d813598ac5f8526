"""Dense feature extraction for the toxicity classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowlens.llm.texts import CharacterCounts, Tokens, distinct_pairs, safe_ratio
from flowlens.llm.toxicity.lexicon import Lexicon
from flowlens.llm.toxicity.words import NormalisedWords

# Common insults and swear words in English, French, German and Spanish. Other terms are learned from labelled data.
INSULTS = """
    asshole bastard bitch bullshit cretin dickhead dumb dumbass fuck fucker fucking idiot idiots imbecile jackass jerk
    loser losers moron morons prick scum scumbag shit slut stupid twat wanker whore
    abruti connard connasse crétin imbécile merde putain salaud salope
    arschloch dummkopf miststück scheiße schlampe trottel vollidiot wichser
    cabrón estúpida estúpido gilipollas idiota imbécil mierda pendejo puta
""".split()

# Second-person pronouns and possessives in the same languages.
SECOND_PERSON = """
    u ur you you're you’re your yours yourself
    toi ton tu vos votre vous
    dein deine dich dir du euch
    tú tus usted ustedes vosotros
""".split()

PROXIMITY_WINDOW = 4


def extract_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Return a mapping from feature name to per-text rates in [0, 1]."""
    words = NormalisedWords(texts)
    char_counts = CharacterCounts.of(texts)
    tokens = words.tokens

    def average_over_tokens(values: np.ndarray) -> np.ndarray:
        return safe_ratio(tokens.total(values), tokens.counts)

    is_insult = _is_in(words.plain, INSULTS)
    word_weights = lexicon.weigh(words.plain)
    stem_weights = np.max([lexicon.weigh(stems) for stems in words.stems()], axis=0)
    vocab_scores = np.max([is_insult, word_weights, stem_weights], axis=0)
    token_scores = vocab_scores[tokens.codes]
    is_obfuscated = words.disguised[tokens.codes]
    is_second_person = _is_in(words.plain, SECOND_PERSON)[tokens.codes]
    is_all_caps = pc.and_(
        pc.utf8_is_upper(tokens.distinct), pc.greater(pc.utf8_length(words.plain), 1)
    )
    doc_indices, codes = distinct_pairs(tokens.owners, tokens.codes)
    distinct_score_sums = np.bincount(doc_indices, vocab_scores[codes], len(texts))
    return {
        "abuse_density": average_over_tokens(token_scores),
        "certain_abuse_density": average_over_tokens(token_scores > 0.95),
        "vocabulary_abuse_density": safe_ratio(
            distinct_score_sums, np.bincount(doc_indices, minlength=len(texts))
        ),
        "abuse_variety": distinct_score_sums / (distinct_score_sums + 10),
        "listed_density": average_over_tokens(is_insult[tokens.codes]),
        "learnt_density": average_over_tokens(word_weights[tokens.codes]),
        "stem_density": average_over_tokens(stem_weights[tokens.codes]),
        "second_person_rate": average_over_tokens(is_second_person),
        "addressed_abuse_density": average_over_tokens(
            token_scores * _is_near_marked(is_second_person, tokens)
        ),
        "capital_rate": safe_ratio(
            char_counts.upper, char_counts.upper + char_counts.lower
        ),
        "shouted_word_rate": average_over_tokens(
            is_all_caps.to_numpy(zero_copy_only=False)[tokens.codes]
        ),
        "emphasis_rate": safe_ratio(char_counts.emphasis, sum(char_counts)),
        "punctuation_rate": safe_ratio(
            char_counts.punctuation + char_counts.symbol, sum(char_counts)
        ),
        "obfuscation_rate": average_over_tokens(is_obfuscated),
        "obfuscated_abuse_density": average_over_tokens(token_scores * is_obfuscated),
    }


def _is_in(words: pa.Array, word_list: list[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(word_list, words.type)).to_numpy(
        zero_copy_only=False
    )


def _is_near_marked(mask: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Flag tokens within ``PROXIMITY_WINDOW`` positions of a token set in ``mask`` in the same text."""
    centres = np.flatnonzero(mask)[:, None]
    window_indices = np.clip(
        centres + np.arange(-PROXIMITY_WINDOW, PROXIMITY_WINDOW + 1), 0, len(mask) - 1
    )
    is_near = np.zeros_like(mask)
    is_near[window_indices[tokens.owners[window_indices] == tokens.owners[centres]]] = (
        True
    )
    return is_near
