"""Text outputs: sorted ``key<TAB>value`` lines, and files chosen by the key's initial."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from linetally.functions.text import key_value_line
from linetally.operators.ordering import file_for_initial


def write_lines(df: DataFrame, path: str, line: Column, order: Sequence[str | Column]) -> None:
    """Write one text line per row, in ``order`` across the part files; fails if ``path`` exists.

    The sort is a range-partitioned global sort, so part file ``i`` holds
    keys before those of part file ``i + 1`` and no task sees all rows.
    """
    (df.orderBy(*order).select(line.alias("value"))
     .write.mode("errorifexists").text(path))


def write_key_values(df: DataFrame, path: str, key: str, values: Sequence[str]) -> None:
    """Write ``key<TAB>value…`` lines ordered by key bytes; fails if ``path`` exists."""
    write_lines(df, path, key_value_line(key, *values), [key])


def write_by_initial(df: DataFrame, path: str, key: str, values: Sequence[str], files: int = 2) -> None:
    """Write ``key<TAB>value…`` lines into ``files`` part files chosen by the key's initial.

    A to K go to part ``1 % files``, L to Z to ``2 % files``, anything else
    to part 0; lines are ordered by key bytes inside each file.  The part
    number is the file number: ``part-0000N`` holds file N.  Spark writes no
    part for a file number without keys, so a missing part is an empty file.
    """
    file_no = file_for_initial(key, files)
    (df.repartitionById(files, file_no)
     .sortWithinPartitions(key)
     .select(key_value_line(key, *values).alias("value"))
     .write.mode("errorifexists").text(path))
