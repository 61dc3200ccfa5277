"""Tokenizers and label parsing as built-in column expressions.

White space here is the ASCII set space, tab, newline, carriage return, form feed and
vertical tab (Java's ``\\s``); nothing is interpreted row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java-regex class of the six ASCII white-space characters.
WS = r"[ \t\n\r\f\x0B]"
# Raw-token delimiters of the word-count job: vertical tab is *not* among them.
RAW_DELIMS = r"[ \t\n\r\f]"

# ASCII letters for lower-casing that leaves every other character alone.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def empty_strings() -> Column:
    """A typed empty array<string> literal."""
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


def _split_nonempty(c: Column) -> Column:
    # array_remove is a plain expression (no lambda), so it stays inside generated code.
    return F.coalesce(F.array_remove(F.split(c, f"{WS}+"), ""), empty_strings())


def alnum_tokens(c: Column | str) -> Column:
    """White-space pieces with every character outside A-Z, a-z, 0-9 and _ deleted; empties dropped.

    Deleting non-word characters before splitting gives the same pieces, because the deleted
    characters are never white space and empty pieces are dropped either way. Java's ``\\w`` and ``\\s`` are
    just these ASCII characters, and match many times faster than the same set spelt out.
    """
    cleaned = F.regexp_replace(_col(c), r"[^\w\s]", "")
    return _split_nonempty(cleaned)


def lower_tokens(c: Column | str) -> Column:
    """White-space pieces with ASCII A-Z lower-cased; punctuation and other letters kept."""
    return _split_nonempty(F.translate(_col(c), ASCII_UPPER, ASCII_LOWER))


def raw_tokens(c: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, newline, CR and FF (VT stays inside)."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(f"[^ \t\n\r\f]+"), 0), empty_strings())


def label_list(c: Column | str, suffix: str | None = None) -> Column:
    """Comma-separated labels, each trimmed, empties dropped; order, case and repeats kept.

    With ``suffix`` only labels ending in it (case-sensitive) are kept. Null gives [].
    """
    pieces = F.array_remove(F.transform(F.split(_col(c), ","), strip_ws), "")
    if suffix is not None:
        pieces = F.filter(pieces, lambda t: t.endswith(suffix))
    return F.coalesce(pieces, empty_strings())
