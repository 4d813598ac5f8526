"""String functions for labels and column headers."""

import re

from flowlens.functions.sql import literal

BENIGN_LABEL = "BENIGN"

# Every character with the Unicode White_Space property. Spark's built-in trim only removes spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: str) -> str:
    """Cast the value to a string and strip leading and trailing whitespace."""
    return f"btrim(string({text}), {literal(WHITESPACE)})"


def is_benign(label: str, benign_label: str = BENIGN_LABEL) -> str:
    """Check whether a label denotes benign traffic, ignoring case."""
    return f"(upper({label}) = {literal(benign_label.upper())})"


def decode_uri_path(path: str) -> str:
    """Percent-decode a path from Spark's file metadata. Plus signs are preserved, not decoded as spaces."""
    return f"url_decode(replace({path}, '+', '%2B'))"


def column_name(header: str) -> str:
    """The table column that a file header stands for: `` Bwd Packets/s`` gives ``bwd_packets_s``."""
    separator_pattern = literal(r"[^\p{L}\p{N}]+")
    return f"regexp_replace(lower({trim_whitespace(header)}), {separator_pattern}, '_')"


def column_name_of(header: str) -> str:
    """Normalise a user-supplied header. This is the Python equivalent of ``column_name``."""
    return re.sub(r"[\W_]+", "_", header.strip(WHITESPACE).lower())
