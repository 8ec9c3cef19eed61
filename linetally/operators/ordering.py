"""Ordering, limits, line numbers and file numbers by initial."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sort_by_key(df: DataFrame, key: str | Sequence[str], total: bool = True) -> DataFrame:
    """Order rows by key bytes: totally (range-partitioned) or within each partition."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*keys) if total else df.sortWithinPartitions(*keys)


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """``n`` rows: any ``n`` without an order, else the first ``n`` in that order."""
    if order_by:
        return df.orderBy(*[_col(c) for c in order_by]).limit(n)
    return df.limit(n)


def file_for_initial(key: str | Column, files: int = 2) -> Column:
    """Output file number from the key's initial.

    A to K go to ``1 % files``, L to Z to ``2 % files`` and any other initial
    to file 0; K counts as A to K.
    """
    k = _col(key)
    return (F.when(k.rlike(r"\A[A-K]"), F.lit(1 % files))
            .when(k.rlike(r"\A[L-Z]"), F.lit(2 % files))
            .otherwise(F.lit(0)).cast("int"))


def number_lines(df: DataFrame, order: Sequence[str | Column], within: Sequence[str] = (),
                 name: str = "line_no") -> DataFrame:
    """Add a 1-based line number by ``order`` within each ``within`` group (or over all rows).

    No group is gathered into one task.  Rows are range-partitioned and
    sorted by ``(within, order)``; each partition numbers its rows in sorted
    order, and a small table of per-partition group sizes gives every
    partition the number of rows of its groups that precede it.  Rows that
    tie on ``order`` get distinct numbers in no promised order.

    The sorted, locally numbered rows are checkpointed to the session's
    checkpoint folder before the sizes are taken, so the sizes and the rows
    come from one evaluation: a second evaluation could sample other range
    bounds and place rows in other partitions, and would repeat all the
    work upstream.
    """
    from linetally.session import checkpoint_root

    keys = [F.col(c) for c in within] + [_col(c) for c in order]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    # Within a task, monotonically_increasing_id counts rows in the order
    # they flow, offset by the partition number in the upper bits.
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    checkpoint_root(df.sparkSession)
    tagged = ranged.select("*", F.spark_partition_id().alias("_part"), local.alias("_local")).checkpoint(eager=True)
    sizes = tagged.groupBy("_part", *within).agg(F.min("_local").alias("_start"),
                                                 F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    offsets = offsets.select("_part", *within, "_start", "_before")
    if not within:
        # One row per partition: a bound fixed by the partition count.
        offsets = F.broadcast(offsets)
    numbered = tagged.join(offsets, ["_part", *within])
    line_no = (F.col("_before") + F.col("_local") - F.col("_start") + 1).cast("int")
    return numbered.select(*df.columns, line_no.alias(name))
