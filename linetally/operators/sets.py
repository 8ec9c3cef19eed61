"""Bag unions of differently shaped inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_union(sources: Sequence[tuple[str, DataFrame]], source_col: str = "source") -> DataFrame:
    """Union of ``(tag, df)`` inputs with a column naming each row's origin.

    Every input must already carry the same column names; nothing is
    deduplicated (a bag union).
    """
    tagged = [df.select(F.lit(tag).alias(source_col), *df.columns) for tag, df in sources]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
