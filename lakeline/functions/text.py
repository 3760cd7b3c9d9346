"""Text expressions: decoding, tokens, hashtags, prefixes and captures."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of white space, Unicode-aware, for whole-token matching.
WHITESPACE_RUN = r"(?U)\s+"

# The capture used to pull a post's text out of its raw text dump: everything
# between "text=" and the last "source=" on the same line.
RAW_TEXT_PATTERN = "text=(.*)source="


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: str | Column) -> Column:
    """Binary to text as UTF-8; each invalid byte sequence becomes U+FFFD
    (maximal-subpart rule).  Null stays null."""
    return F.make_valid_utf8(col_(c).cast("string"))


def space_tokens(c: str | Column) -> Column:
    """Tokens split on single space characters only; tabs and line breaks
    stay inside tokens and repeated spaces give empty tokens."""
    return F.split(col_(c), " ", -1)


def hashtags(c: str | Column) -> Column:
    """Array of the space-separated tokens that start with '#', kept exactly."""
    return F.filter(space_tokens(c), lambda t: t.startswith("#"))


def has_any_token(c: str | Column, terms: Iterable[str]) -> Column:
    """True when some white-space-delimited token equals some term, ignoring
    case.  No terms keeps every row."""
    terms = [t.lower() for t in terms]
    if not terms:
        return F.lit(True)
    tokens = F.split(F.lower(col_(c)), WHITESPACE_RUN, -1)
    return F.coalesce(F.arrays_overlap(tokens, F.array(*[F.lit(t) for t in terms])), F.lit(False))


def extract_pattern(c: str | Column, pattern: str, group: int = 1) -> Column:
    """First match of a Java regular expression; '' when nothing matches."""
    return F.regexp_extract(col_(c), pattern, group)


def raw_post_text(c: str | Column) -> Column:
    """The text captured from a post's raw dump (greedy, single line)."""
    return extract_pattern(c, RAW_TEXT_PATTERN, 1)


def null_if_prefix(c: str | Column, prefix: str) -> Column:
    """Null when the text starts with ``prefix`` (case-sensitive), else the text."""
    c = col_(c)
    return F.when(~c.startswith(prefix), c)


def is_blank(c: str | Column) -> Column:
    """True for empty and all-white-space text."""
    return col_(c).rlike(r"^\s*$")
