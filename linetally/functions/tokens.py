"""Comma-separated tokens and their normal form.

A line gives its tokens like this: a line made only of separators gives none;
otherwise trailing separators are removed and the rest is split at every
separator, so an empty line gives one empty token and inner empty tokens are
kept.  A token's normal form is its full Unicode upper case (``ß`` becomes
``SS``, no locale rules) with characters up to U+0020 removed from both ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.fields import literal_regex

# Characters from U+0000 to U+0020 at either end of a token.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_tokens(line: str | Column, sep: str = ",") -> Column:
    """The raw tokens of a line as an array (empty for a line of only separators)."""
    s = literal_regex(sep)
    text = _col(line)
    only_separators = text.rlike(rf"\A({s})+\z")
    stripped = F.regexp_replace(text, rf"({s})+\z", "")
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(stripped, s, -1))


def normalize_token(token: str | Column) -> Column:
    """Upper-case with full Unicode mapping, then strip U+0000..U+0020 from both ends."""
    return F.regexp_replace(F.upper(_col(token)), _EDGE_CONTROL, "")


def explode_tokens(df: DataFrame, col: str = "line", sep: str = ",",
                   keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``position`` and ``token``.

    ``position`` is the zero-based index of the token in its line.
    """
    keep = keep or []
    exploded = df.select(*keep, F.posexplode(line_tokens(col, sep)).alias("position", "raw"))
    return exploded.select(*keep, F.col("position").cast("int").alias("position"),
                           normalize_token("raw").alias("token"))


def words(text: str | Column) -> Column:
    """The upper-case pieces of a text between characters up to U+0020, as an array; NULL gives none."""
    pieces = F.split(F.upper(F.coalesce(_col(text), F.lit(""))), r"[\x00-\x20]+", -1)
    return F.array_remove(pieces, "")
