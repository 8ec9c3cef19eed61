"""Positional fields of comma-separated lines, and the predicates on them.

Lines are split at every separator, with no quoting rules: a quoted comma
shifts the later fields, exactly as a plain split does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer, optionally signed, with white space allowed around it.
INTEGER_TEXT = r"\A\s*[+-]?[0-9]+\s*\z"
# A base-10 number without sign, white space allowed around it.
AMOUNT_TEXT = r"\A\s*[0-9]+(?:\.[0-9]+)?\s*\z"
# Blank means empty or only white space.
BLANK = r"\A\s*\z"


def literal_regex(sep: str) -> str:
    """Escape a separator so that ``split`` treats it as literal text."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in sep)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(line: str | Column, sep: str = ",") -> Column:
    """All fields of a line; an empty line has one empty field."""
    return F.split(_col(line), literal_regex(sep), -1)


def field_count(line: str | Column, sep: str = ",") -> Column:
    """Number of fields: one more than the number of separators."""
    return F.size(fields(line, sep))


def project_field(line: str | Column, index: int, sep: str = ",") -> Column:
    """Field ``index`` (zero-based) unchanged, or NULL when the line is shorter."""
    return F.get(fields(line, sep), index)


def is_capitalized(value: str | Column) -> Column:
    """True when the value starts with an ASCII capital A-Z.

    Empty, lower-case, space-led and non-ASCII-initial values fail, and so
    does NULL (the result is then false, not NULL).
    """
    initial = F.substring(_col(value), 1, 1)
    return F.coalesce(initial.between(F.lit("A"), F.lit("Z")), F.lit(False))


def parse_int(value: str | Column) -> Column:
    """The value as a 32-bit integer if it is base-10 integer text, else NULL.

    White space around the digits is allowed; decimals, words and values
    beyond the 32-bit range give NULL.
    """
    v = _col(value)
    return F.when(v.rlike(INTEGER_TEXT), v.try_cast("int"))


def is_blank(line: str | Column) -> Column:
    """True for an empty line or one made only of white space."""
    return _col(line).rlike(BLANK)
