"""Row-level operators on delimited lines: typed key/number pairs and row filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.fields import fields, is_capitalized, parse_int


def project_keyed_int(lines: DataFrame, key: str = "key", value: str = "value", line_col: str = "line",
                      sep: str = ",", strict: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """``keep…, key, value`` from ``key,number`` lines: field 0 unchanged and field 1 as an integer.

    Lines with fewer than two fields or a field 1 that is not base-10
    integer text are dropped; with ``strict`` they fail the job instead.
    """
    parts = fields(line_col, sep)
    number = parse_int(F.get(parts, 1))
    if strict:
        number = F.when(number.isNotNull(), number).otherwise(
            F.raise_error(F.concat(F.lit("not a key,number line: "), F.col(line_col))).cast("int"))
    typed = lines.select(*keep, F.get(parts, 0).alias(key), number.alias(value))
    return typed.where(F.col(value).isNotNull())


def filter_capitalized(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` starts with an ASCII capital A-Z."""
    return df.where(is_capitalized(col))


def filter_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where none of ``columns`` is NULL."""
    return df.dropna(subset=list(columns))
