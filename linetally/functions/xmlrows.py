"""XML dumps with one ``<row a="…" />`` element per line.

A line is a row when it is exactly one well-formed XML element named ``row``
(surrounding white space aside).  Attribute values come back entity-decoded
and trimmed; an attribute that is absent is NULL and one that is present but
empty is the empty string, so callers can tell the two apart.

Parsing uses Spark's own ``from_xml``.  Each line is parsed exactly once: the
parse sits behind a generator, which the optimizer does not inline into
later filters and projections, so reading eight attributes and testing the
result does not parse the line nine times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A row without content or a bracket in its values, as nearly all are.
_PLAIN_ROW = r"\A\s*<row(?:\s[^<>]*)?/>\s*\z"
_ATTRIBUTES = r"""(?:\s+[^\s=<>/"']+\s*=\s*(?:"[^"<]*"|'[^'<]*'))*+\s*"""
# One element named row and nothing after it.  Whether its content is well
# formed is left to the parser.
_ONE_ROW_ELEMENT = rf"\A\s*<row{_ATTRIBUTES}(?:/>|>[^<]*+(?:<(?!/row\s*>)[^<]*+)*+</row\s*>)\s*\z"
# A row that holds another end of a row: one inside it, or several rows on a line.
_FROM_ROW_TO_ROW = rf"(?s)\A\s*<row{_ATTRIBUTES}>.*</row\s*>\s*\z"
# A value between double quotes that is well formed whatever comes before it: no control or unusual characters, and only
# references that always stand for one.
_PLAIN_TEXT = r'[^"<&\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F\x{D800}-\x{DFFF}\x{FFFE}\x{FFFF}]*+'
_PLAIN_VALUE = rf'"{_PLAIN_TEXT}(?:&(?:lt|gt|amp|quot|apos|#xA|#xD|#x9);{_PLAIN_TEXT})*+"'
# Name of an element put around a line; a line that names it itself could end it early.
_ROOT = "around-the-line"
# Lines that frame a dump rather than carry rows.
_XML_DECLARATION = r"\A\s*<\?xml[^<]*\?>\s*\z"
_BLANK = r"\A\s*\z"

_MALFORMED = "_malformed"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _one_row(line: Column) -> Column:
    """True for lines that are one element named row; content that is not well formed may pass."""
    # Under a root of their own, rows that follow each other are several, and rows inside a row are not.
    rooted = F.from_xml(F.concat(F.lit(f"<{_ROOT}>"), line, F.lit(f"</{_ROOT}>")), "row array<string>", {"mode": "PERMISSIVE"})
    single = ~line.contains(_ROOT) & F.coalesce(F.size(rooted["row"]) == 1, F.lit(False))
    # The costlier tests only run where the ones before them fail.
    return line.rlike(_PLAIN_ROW) | line.rlike(_ONE_ROW_ELEMENT) | (line.rlike(_FROM_ROW_TO_ROW) & single)


def parse_xml_rows(lines: DataFrame, attributes: Sequence[str], line_col: str = "line",
                   keep: Sequence[str] = ()) -> DataFrame:
    """``keep…, is_row, attributes…`` for every line.

    ``is_row`` tells whether the line is a row; the attribute columns are
    NULL for lines that are not.
    """
    schema = ", ".join([f"`_{a}` string" for a in attributes] + [f"`{_MALFORMED}` string"])
    options = {"columnNameOfCorruptRecord": _MALFORMED, "mode": "PERMISSIVE"}
    shaped = lines.select(*keep, F.col(line_col).alias("_line"),
                          _one_row(F.col(line_col)).alias("_shaped"))
    parse = F.when(F.col("_shaped"), F.from_xml(F.col("_line"), schema, options))
    parsed = shaped.select(*keep, "_shaped", F.explode(F.array(parse)).alias("_x"))
    # from_xml gives NULL for a row with none of the requested attributes,
    # and fills the malformed column for text that is not well-formed XML.
    is_row = F.col("_shaped") & F.coalesce(F.col("_x")[_MALFORMED].isNull(), F.lit(True))
    return parsed.select(*keep, is_row.alias("is_row"),
                         *[F.when(is_row, F.col("_x")[f"_{a}"]).alias(a) for a in attributes])


def scan_xml_rows(lines: DataFrame, attributes: Sequence[str], line_col: str = "line",
                  keep: Sequence[str] = ()) -> DataFrame:
    """Rows of an XML dump as a table of the requested attributes; other lines are left out."""
    return (parse_xml_rows(lines, attributes, line_col, keep)
            .where(F.col("is_row")).select(*keep, *attributes))


def is_plain_row(line: str | Column, attributes: Sequence[str]) -> Column:
    """True only for rows that are well formed at first sight, with no attributes but these, each at most once and in this order.

    Nearly all lines of a dump are such rows, and this test takes far less time
    than a parse.  Any other line may still be a row.
    """
    every = "".join(rf"(?:[ \t\r\n]++{a}={_PLAIN_VALUE})?+" for a in attributes)
    return _col(line).rlike(rf"\A[ \t\r\n]*+<row{every}[ \t\r\n]*+/>[ \t\r\n]*+\z")


def is_structure(line: str | Column) -> Column:
    """True for lines that frame a dump: blank, the XML declaration, ``<comments>``, ``</comments>``."""
    text = _col(line)
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    return (text.rlike(_BLANK) | text.rlike(_XML_DECLARATION)
            | trimmed.isin("<comments>", "</comments>"))
