"""Fact-to-dimension joins.

A dimension is replicated to every task only after its row count has been
checked against a limit; a larger dimension takes the shuffle path instead.
Counting joins aggregate the facts per key before joining, because Catalyst
does not push an aggregate below a join, and the aggregate is what keeps a
heavily skewed key from piling its rows into one join task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side replicated to every task: at most this many rows and this many
# bytes in Spark's row format.  Each executor holds one hash table built from
# it, so the byte bound, not the row count, is what keeps it in memory.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 256 << 20


def row_bytes(df: DataFrame) -> Column:
    """Bytes of each row in Spark's row format: null bits, 8 bytes a field, and variable-length values.

    Strings and binaries count their bytes rounded up to a whole word;
    nested values count their JSON text, a close upper bound.
    """
    fields = df.schema.fields
    fixed = 8 * ((len(fields) + 63) // 64) + 8 * len(fields)
    total = F.lit(fixed).cast("long")
    for f in fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            size = F.octet_length(c)
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            size = F.octet_length(F.to_json(c))
        else:
            continue
        total = total + F.coalesce(F.ceil(size / F.lit(8)) * 8, F.lit(0)).cast("long")
    return total


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True if ``df`` has at most ``max_rows`` rows taking at most ``max_bytes``.

    Each task keeps only its first ``max_rows + 1`` rows (the lower 33 bits
    of ``monotonically_increasing_id`` number a task's rows) and counts them
    before the exchange, so one partial row per task reaches the final
    count, however large the side.  The capped sum stays within
    ``max_rows`` exactly when the whole side does, and then it counts every
    row, so the byte total is exact too.
    """
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    capped = df.select(row_bytes(df).alias("_bytes"), row_in_task.alias("_row")).where(F.col("_row") <= max_rows)
    head = capped.agg(F.count(F.lit(1)).alias("rows"), F.sum("_bytes").alias("bytes")).first()
    return head["rows"] <= max_rows and (head["bytes"] or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """``(df marked for broadcast, True)`` if it fits the row and byte bounds, else ``(df, False)``."""
    if fits_broadcast(df, max_rows, max_bytes):
        return F.broadcast(df), True
    return df, False


def dimension_keys(dim: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys of a dimension."""
    return dim.select(key).where(F.col(key).isNotNull()).distinct()


def broadcast_semi_join_count(facts: DataFrame, dim: DataFrame, key: str,
                              max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``key, n``: facts per dimension key, listing only keys that have facts.

    Duplicate dimension keys have no effect.  With a small dimension the
    facts are filtered map-side by a replicated hash table before the
    partial count; otherwise the facts are counted first and the counts are
    semi-joined.
    """
    keys, replicated = bounded_broadcast(dimension_keys(dim, key), max_broadcast_rows)
    if replicated:
        kept = facts.select(key).join(keys, key, "left_semi")
        return kept.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(keys, key, "left_semi")


def fact_counts(facts: DataFrame, key: str) -> DataFrame:
    """``key, n``: facts per key, aggregated map-side before the shuffle."""
    return facts.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def repartition_join_count(facts: DataFrame, dim: DataFrame, key: str,
                           attr: str | None = None) -> DataFrame:
    """``key, [attr,] n``: one row per dimension key with its fact count, zero included.

    This is a left outer join of the dimension with per-key fact counts,
    both sides hash-partitioned on the key (a sort-merge join).  A key listed
    more than once keeps its largest ``attr``.
    """
    aggs = [F.max(attr).alias(attr)] if attr else []
    if aggs:
        dim_rows = dim.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    else:
        dim_rows = dimension_keys(dim, key)
    counts = fact_counts(facts, key).hint("merge")
    joined = dim_rows.join(counts, key, "left")
    cols = [key] + ([attr] if attr else [])
    return joined.select(*cols, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def inner_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Plain equi-join: duplicates on either side multiply, NULL keys match nothing."""
    return left.join(right, left[left_key] == right[right_key], "inner")


def hinted_join_count(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                      replicate: str = "left", max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``left_key, n``: inner-join pairs per left key, with the side the caller names replicated.

    The named side is broadcast only if its row count is within the limit;
    otherwise the hint is dropped.  The rows are the same either way.  The
    right side is counted per key before the join, so the pairs are never
    materialized.
    """
    if replicate not in ("left", "right"):
        raise ValueError(f"replicate must be 'left' or 'right', got {replicate!r}")
    counts = (right.where(F.col(right_key).isNotNull())
              .groupBy(F.col(right_key).alias("_right_key")).agg(F.count(F.lit(1)).alias("_pairs")))
    left_side = left.select(left_key).where(F.col(left_key).isNotNull())
    if replicate == "left":
        left_side, _ = bounded_broadcast(left_side, max_broadcast_rows)
    else:
        counts, _ = bounded_broadcast(counts, max_broadcast_rows)
    joined = left_side.join(counts, F.col(left_key) == F.col("_right_key"), "inner")
    return joined.groupBy(left_key).agg(F.sum("_pairs").cast("long").alias("n"))
