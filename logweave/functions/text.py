"""Tokenizer and key expressions for text lines and keyed tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for the whitespace tokenizer: space, tab, line feed, carriage return and form feed.
# Vertical tab, no-break space and ideographic space are ordinary token characters.
WHITESPACE_TOKEN_RE = r"[^ \t\n\r\f]+"


def whitespace_tokens(line: Column) -> Column:
    """Array of the maximal runs of non-white-space characters; never holds an empty token."""
    return F.regexp_extract_all(line, F.lit(WHITESPACE_TOKEN_RE), 0)


def single_space_tokens(line: Column) -> Column:
    """Array of the pieces between single spaces, trailing empty pieces dropped.

    'a  b' gives ['a', '', 'b'], ' a' gives ['', 'a'], 'a  ' gives ['a'], an empty line gives
    [''] and a line of only spaces gives []. Only U+0020 separates; tabs stay inside tokens.
    """
    trimmed = F.rtrim(line)
    only_spaces = (F.length(line) > 0) & (F.length(trimmed) == 0)
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def composite_key(*cols: Column, sep: str = "") -> Column:
    """Row key of joined columns. NULL when any part is NULL, so a missing part never makes a key."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(c)
    return F.concat(*parts)


def null_marked(c: Column, marker: str = "\\N") -> Column:
    """Read a delimited field: the marker (``\\N``) is NULL, anything else is kept as is."""
    return F.when(c == F.lit(marker), F.lit(None).cast("string")).otherwise(c)


def mark_null(c: Column, marker: str = "\\N") -> Column:
    """Write a delimited field: NULL becomes the marker."""
    return F.coalesce(c, F.lit(marker))
