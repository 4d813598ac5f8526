"""Noisy labelling functions that vote on a span: 1 for PII, -1 for non-PII and 0 to abstain."""

import ipaddress
import re
import zlib
from collections.abc import Callable

from flowlens.llm.pii import gazetteers
from flowlens.llm.pii.spans import Span, extract_digits, is_card, is_phone

N_HASHED_FEATURES = 1 << 14

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 4
_WORD = re.compile(r"[^\W_]+")
_PLACEHOLDER = re.compile(
    r"(?i)(\w)(?:[ .-]?\1){7}|12345678|^(\w+) \2$|example$|your.?(?:api|key|token)"
)
_ASSIGNMENT = re.compile(r"""=\W{0,5}$|:\s*["']$""")
_STANDARD_FORMATS = {
    "email": re.compile(r".+\W[A-Za-z]{2,}"),
    "ip": re.compile(r"[0-9.]+|.*::.*|(?:\w+:){7}\w+"),
    "card": re.compile(r"[0-9]{4}(?:[ -][0-9]{4,6}){2,3}"),
    "phone": re.compile(r"[+(].*|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}"),
    "national_id": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
}


class Mention:
    """A span's text, words and surrounding context."""

    def __init__(self, text: str, span: Span):
        self.kind = span.kind
        self.value = text[span.start : span.end]
        self.lead = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
        self.words = _WORD.findall(self.value)
        self.words_before = _WORD.findall(self.lead.lower())[-_CONTEXT_WORDS:]
        self.words_after = _WORD.findall(
            text, span.end, span.end + _CONTEXT_CHARACTERS
        )[:1]

    def votes(self) -> list[int]:
        return [int(labeler(self)) for labeler in LABELERS]

    def traits(self) -> list[int]:
        """Return hashed shape and context features that let the classifier generalise beyond the labelers."""
        shape = re.sub(r"\d+", "9", re.sub(r"[^\W\d]\w*", "a", self.value))
        features = [
            ("shape", shape, len(self.value).bit_length()),
            ("word before", self.words_before[-1:]),
            ("second word before", self.words_before[-2:-1]),
            ("sign before", re.sub(r"\w", "", self.lead.rstrip()[-1:])),
            ("word after", self.words_after),
        ]
        return [
            zlib.crc32(repr((self.kind, feature)).encode()) % N_HASHED_FEATURES
            for feature in features
        ]


def customary_format(mention: Mention) -> int:
    pattern = _STANDARD_FORMATS.get(mention.kind)
    return bool(pattern and pattern.fullmatch(mention.value))


def validity(mention: Mention) -> int:
    """Vote 1 for a valid checksum and -1 for an invalid value. Valid syntax or length alone is not evidence of PII."""
    match mention.kind:
        case "card":
            return 1 if is_card(mention.value) else -1
        case "account":
            return 1 if _is_iban(mention.value) else -1
        case "phone":
            return 0 if is_phone(mention.value) else -1
        case "ip":
            return 0 if _is_ip_address(mention.value) else -1
    return 0


def placeholder(mention: Mention) -> int:
    return -bool(_PLACEHOLDER.search(mention.value))


def known_beginning(mention: Mention) -> int:
    match mention.kind:
        case "name":
            return mention.words[0] in gazetteers.FIRST_NAMES
        case "card":
            return mention.value.startswith(gazetteers.CARD_PREFIXES) and len(
                extract_digits(mention.value)
            ) in (15, 16)
        case "secret":
            return mention.value.startswith(gazetteers.KEY_PREFIXES)
    return 0


def known_ending(mention: Mention) -> int:
    match mention.kind:
        case "name":
            return mention.words[-1] in gazetteers.SURNAMES
        case "address":
            return not gazetteers.STREET_TYPES.isdisjoint(mention.words[2:])
        case "email":
            return not gazetteers.MAIL_PROVIDERS.isdisjoint(mention.words[-3:])
    return 0


def institution(mention: Mention) -> int:
    has_institution_word = not gazetteers.INSTITUTIONS.isdisjoint(
        [*mention.words, *mention.words_after]
    )
    return -(mention.kind == "name" and has_institution_word)


def announced(mention: Mention) -> int:
    return not gazetteers.CONTEXT_KEYWORDS[mention.kind].isdisjoint(
        mention.words_before
    )


def announced_as_harmless(mention: Mention) -> int:
    return -(not gazetteers.NON_PII_KEYWORDS.isdisjoint(mention.words_before[-2:]))


def assigned(mention: Mention) -> int:
    return (
        mention.kind == "secret"
        and not announced_as_harmless(mention)
        and bool(_ASSIGNMENT.search(mention.lead))
    )


REGEX_LABELERS = (customary_format, validity, placeholder)
GAZETTEER_LABELERS = (known_beginning, known_ending, institution)
CONTEXT_LABELERS = (announced, announced_as_harmless, assigned)
LABELERS: tuple[Callable[[Mention], int], ...] = (
    *REGEX_LABELERS,
    *GAZETTEER_LABELERS,
    *CONTEXT_LABELERS,
)


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True
