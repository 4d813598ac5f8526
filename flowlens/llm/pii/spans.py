"""Regex detection of high-confidence and candidate PII spans. Every pattern runs in time linear in the text length."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from flowlens.llm.pii.gazetteers import FIRST_NAMES, TITLES

HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (
    *HIGH_CONFIDENCE_KINDS,
    "national_id",
    "account",
    "secret",
    "birth_date",
    "address",
    "name",
)

_LOCAL_PART_CHARACTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}+"
_NUMERIC_CANDIDATES = [
    (
        "ip",
        re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    ),
    (
        "card",
        re.compile(
            r"(?<![\w+])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?)\b"
        ),
    ),
    (
        "phone",
        re.compile(
            r"(?<![\w.-])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}\b"
        ),
    ),
    ("phone", re.compile(r"(?<![\w.-])0[1-9][0-9]{0,3}(?:[ /.-][0-9]{2,8}){1,4}\b")),
    (
        "national_id",
        re.compile(r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"),
    ),
    (
        "account",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    ),
    (
        "secret",
        re.compile(
            r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}"
        ),
    ),
    (
        "birth_date",
        re.compile(
            r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4})\b"
        ),
    ),
    ("address", re.compile(rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}\b")),
]
_OBFUSCATED_AT = re.compile(r"[\[(](?:at|AT)[\])]")
_OBFUSCATED_EMAIL = re.compile(
    r"(?i)\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,5}"
)
_NAME_PAIR = re.compile(rf"({_CAPITALISED})(\.?) (?=({_CAPITALISED})\b)")
_DIGIT = re.compile(r"[0-9]")
_LINE_WITH_DIGIT = re.compile(r"^[^0-9\n]*+[0-9].*", re.MULTILINE)


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def in_text_order(span: Span) -> tuple[int, int, int]:
    return span.start, PII_KINDS.index(span.kind), span.end


def find_high_confidence_spans(text: str) -> list[Span]:
    """Find well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers.

    For each kind, take the leftmost non-overlapping matches and drop those that fail validation.
    """
    spans = list(_find_emails(text))
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, is_card),
        ("phone", _PHONE, is_phone),
    )
    for line_range in _find_lines_with_digits(text):
        for kind, pattern, is_valid in detectors:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text, *line_range)
                if is_valid(match[0])
            ]
    return sorted(spans, key=in_text_order)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield spans that loosely match a PII format. Most are false positives."""
    for line_range in _find_lines_with_digits(text):
        for kind, pattern in _NUMERIC_CANDIDATES:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text, *line_range)
            )
    if ("(" in text or "[" in text) and _OBFUSCATED_AT.search(text):
        yield from (
            Span("email", *match.span()) for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    for match in _NAME_PAIR.finditer(text):
        if match[1] in TITLES:
            yield Span("name", *match.span(3))
        elif match[1] in FIRST_NAMES and not match[2]:
            yield Span("name", match.start(), match.end(3))


def extract_digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def is_card(value: str) -> bool:
    """Return whether ``value`` has 12 to 19 digits and passes the Luhn check."""
    digits = extract_digits(value)
    weighted_digits = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(weighted_digits) % 10 == 0


def is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _is_ip(value: str) -> bool:
    return all(float(octet) <= 255 for octet in value.split("."))


def _find_lines_with_digits(text: str) -> list[tuple[int, int]]:
    has_digit = any(digit in text for digit in "0123456789")
    return (
        [line.span() for line in _LINE_WITH_DIGIT.finditer(text)] if has_digit else []
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Match the domain, then scan left, because matching the local part first is quadratic on long runs of letters."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()
