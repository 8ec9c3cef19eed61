"""Rendering of report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The labelled join report: country, wins, then two spaces, a tab and the count.
CHAMPION_LABEL = "%s win: %d times, boots count:  \t%d"


def format_label(template: str, *cols: str | Column) -> Column:
    """``printf``-style rendering of one report line from key and attribute columns."""
    return F.format_string(template, *[F.col(c) if isinstance(c, str) else c for c in cols])


def key_value_line(key: str | Column, *values: str | Column) -> Column:
    """``key<TAB>value…``; a NULL key or value renders as an empty field."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in (key, *values)]
    return F.concat_ws("\t", *parts)
