"""Delimited-text expressions: field splitting, counting and typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double-quoted stretch.  A field with "" inside is two of them in a row.
_QUOTED_FIELD = r'"[^"]*"'

# Plain decimal text, unlike what a cast accepts ("1d", "NaN").
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def csv_field_count(line: str | Column, sep: str = ",") -> Column:
    """Number of fields in a CSV line where a double-quoted field may hold the
    separator (it counts once)."""
    line = F.col(line) if isinstance(line, str) else line
    bare = F.regexp_replace(line, _QUOTED_FIELD, "")
    return F.size(F.split(bare, _regex_literal(sep), -1))


def csv_fields(line: str | Column, n: int, sep: str = ",") -> Column:
    """Struct ``f1..fn`` of the first n CSV fields as text (quotes removed,
    spaces kept, missing or empty fields null, later fields dropped)."""
    line = F.col(line) if isinstance(line, str) else line
    schema = ", ".join(f"f{i} string" for i in range(1, n + 1))
    return F.from_csv(line, F.lit(schema), {"sep": sep, "escape": '"', "mode": "PERMISSIVE"})


def split_fields(line: str | Column, sep: str) -> Column:
    """Array of fields split on a literal separator, with no quoting rules."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, _regex_literal(sep), -1)


def field(fields: Column, i: int) -> Column:
    """Field i (0-based) of a split array; null when missing or empty."""
    return F.nullif(F.get(fields, i), F.lit(""))


def int_or_null(text: Column, dtype: str = "int") -> Column:
    """Text as an integer of ``dtype``; null for empty, non-numeric or
    out-of-range text."""
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), text.try_cast(dtype))


def number_or_null(text: Column, dtype: str = "float") -> Column:
    """Plain decimal text as a number of ``dtype``; null for anything else."""
    return F.when(text.rlike(_NUMBER), text.try_cast(dtype))


def is_bad_int(text: Column, dtype: str = "int") -> Column:
    """True when the text is present but not a valid integer of ``dtype``."""
    return text.isNotNull() & (text != "") & int_or_null(text, dtype).isNull()


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)
