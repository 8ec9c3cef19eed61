"""Bloom filters built on the cluster, saved as one-row tables, used to prune facts.

A filter is one row: ``num_bits`` (m), ``num_hashes`` (k), ``hash`` (the
family used) and ``bits``, ``ceil(m / 64)`` 64-bit words in which bit ``j``
of word ``w`` is position ``64 w + j``.

Two hash families are offered:

- ``xxhash64`` (the default): the ``i``-th position is
  ``pmod(xxhash64(key, i), m)``.  The k hashes are independent, so a key that
  is not in the filter passes with probability (set bits / m)^k.
- ``md5``: ``h1`` and ``h2`` are the first and second eight hex digits of
  the key's MD5 digest read as unsigned integers, and the ``i``-th position
  is ``(h1 + i h2) mod m``.  Any system with MD5 can recompute these bits.
  Two hashes give all positions, so in a filter with few bits set a stranger
  can share all of a member's positions, with odds near (members / m^2).

The filter row names its family, and a probe uses the family it was built with.

Building explodes each key into its k positions and ORs them into words per
word index, so the work is spread over the keys' partitions; only the
``ceil(m / 64)`` words, whose number is fixed by ``m`` and capped, meet in
one row.  Probing reads the words through a scalar subquery, evaluated once
per query, so no fact row moves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names stored with a filter for each hash family.
HASH_FAMILIES = {
    "xxhash64": "xxhash64 per position",
    "md5": "md5 double hashing",
}
HASH_FAMILY = HASH_FAMILIES["xxhash64"]
# Largest filter kept in one row: 2^28 bits, 32 MiB, for some 28 million keys at 1 %.
MAX_BITS = 1 << 28

FILTER_SCHEMA = "num_bits bigint, num_hashes int, hash string, bits array<bigint>"


def bloom_size(expected_items: int, fpp: float) -> tuple[int, int]:
    """``(m, k)``: ``m = trunc(-n ln p / ln^2 2)`` bits and ``k = round(m ln 2 / n)`` hashes, each at least 1."""
    if not expected_items > 0:
        raise ValueError(f"expected_items must be positive, got {expected_items}")
    if not 0.0 < fpp < 1.0:
        raise ValueError(f"fpp must lie strictly between 0 and 1, got {fpp}")
    m = max(1, int(-expected_items * math.log(fpp) / (math.log(2) ** 2)))
    k = max(1, int(math.floor(m * math.log(2) / expected_items + 0.5)))
    if m > MAX_BITS:
        raise ValueError(f"a filter of {m} bits exceeds the {MAX_BITS} bits that one row holds; "
                         "join without a filter (repartition_join_count) or accept a higher fpp")
    return m, k


def _family(hash: str) -> str:
    """The stored name of a hash family given by its short or stored name."""
    if hash in HASH_FAMILIES:
        return HASH_FAMILIES[hash]
    if hash in HASH_FAMILIES.values():
        return hash
    raise ValueError(f"unknown hash family {hash!r}; expected one of {sorted(HASH_FAMILIES)}")


def bloom_positions(key: Column, num_bits: int, num_hashes: int, hash: str = "xxhash64") -> list[Column]:
    """The ``k`` bit positions of a string key (NULL for a NULL key) in the given hash family."""
    m = F.lit(num_bits).cast("long")
    if _family(hash) == HASH_FAMILIES["xxhash64"]:
        # A NULL key would hash to the seed, so it is kept NULL.
        return [F.when(key.isNotNull(), F.pmod(F.xxhash64(key, F.lit(i)), m)) for i in range(num_hashes)]
    digest = F.md5(key)
    a = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    b = F.conv(F.substring(digest, 9, 8), 16, 10).cast("long")
    return [F.pmod(a + F.lit(i).cast("long") * b, m) for i in range(num_hashes)]


def bloom_build(keys: DataFrame, key: str, expected_items: int = 1000, fpp: float = 0.01,
                hash: str = "xxhash64") -> DataFrame:
    """Build a filter of the string form of ``keys[key]``; NULL keys are left out."""
    family = _family(hash)
    m, k = bloom_size(expected_items, fpp)
    words = (m + 63) // 64
    key_col = F.col(key).cast("string")
    positions = (keys.select(key_col.alias("k")).where(F.col("k").isNotNull())
                 .select(F.explode(F.array(*bloom_positions(F.col("k"), m, k, family))).alias("pos")))
    set_bits = positions.select(F.shiftright("pos", 6).alias("word"),
                                F.expr("shiftleft(1L, CAST(pos & 63 AS INT))").alias("bit"))
    every_word = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bit"))
    per_word = set_bits.union(every_word).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    dense = F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda word: word["bits"])
    return per_word.agg(dense.alias("bits")).select(
        F.lit(m).cast("long").alias("num_bits"), F.lit(k).cast("int").alias("num_hashes"), F.lit(family).alias("hash"), "bits")


def materialize(bloom: DataFrame) -> DataFrame:
    """Compute a filter once and keep it in the session's checkpoint folder.

    A freshly built filter is read several times (its shape, the coverage
    check, the probe); the checkpoint makes those reads share one build and
    cuts its lineage.
    """
    from linetally.session import checkpoint_root

    checkpoint_root(bloom.sparkSession)
    return bloom.checkpoint(eager=True)


def save_bloom(bloom: DataFrame, path: str) -> None:
    """Save a filter as a one-row Parquet table; fails if ``path`` exists."""
    bloom.coalesce(1).write.mode("errorifexists").parquet(path)


def load_bloom(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved filter."""
    return spark.read.schema(FILTER_SCHEMA).parquet(path)


def _filter_shape(bloom: DataFrame) -> tuple[int, int, str]:
    """``(m, k, hash family)`` of a filter, after checking the family is known."""
    head = bloom.select("num_bits", "num_hashes", "hash").first()
    if head is None:
        raise ValueError("the Bloom filter table is empty")
    if head["hash"] not in HASH_FAMILIES.values():
        raise ValueError(f"filter built with unknown hash {head['hash']!r}")
    return int(head["num_bits"]), int(head["num_hashes"]), head["hash"]


def might_contain(key: str | Column, bloom: DataFrame, shape: tuple[int, int, str] | None = None) -> Column:
    """True when the key passes the filter: all k of its bits are set.

    Members always pass; a non-member passes with the filter's false
    positive rate.  NULL keys give NULL, which a ``where`` drops.
    ``shape`` is the filter's ``(m, k, hash family)`` when the caller has
    read it already.
    """
    m, k, family = shape or _filter_shape(bloom)
    bits = bloom.select("bits").scalar()
    key_col = (F.col(key) if isinstance(key, str) else key).cast("string")
    tests = [F.getbit(F.get(bits, F.shiftright(p, 6).cast("int")), p.bitwiseAND(F.lit(63)).cast("int")) == 1
             for p in bloom_positions(key_col, m, k, family)]
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return out


def bloom_filter_rows(df: DataFrame, key: str, bloom: DataFrame,
                      shape: tuple[int, int, str] | None = None) -> DataFrame:
    """Rows whose key passes the filter: an approximate semi join with no false negatives."""
    return df.where(might_contain(key, bloom, shape))


def bloom_join_count(facts: DataFrame, dim: DataFrame, key: str, bloom: DataFrame | None = None,
                     expected_items: int | None = None, fpp: float = 0.01) -> DataFrame:
    """``key, n``: facts per dimension key, zero included, with facts pruned by the filter first.

    Without a filter one is built from the dimension, sized for
    ``expected_items`` keys or, when that is not given, for the dimension's
    distinct key count; a dimension too large for a one-row filter is an
    error that names the plain join.  The counts equal the unpruned join whatever
    false positives pass, because the join itself still matches keys exactly.
    """
    from linetally.operators.joins import dimension_keys, repartition_join_count

    if bloom is None:
        if expected_items is None:
            expected_items = max(1, dimension_keys(dim, key).count())
        bloom = materialize(bloom_build(dim, key, expected_items, fpp))
    shape = _filter_shape(bloom)
    # A dimension key the filter rejects means a stale filter; fail in the
    # same job rather than return zero counts for it.
    stale = F.raise_error(F.concat(F.lit("the Bloom filter does not cover the dimension; missing key "),
                                   F.col(key).cast("string")))
    checked = dim.where(F.col(key).isNotNull()).withColumn(
        key, F.when(might_contain(key, bloom, shape), F.col(key)).otherwise(stale))
    pruned = bloom_filter_rows(facts.select(key), key, bloom, shape)
    return repartition_join_count(pruned, checked, key)


def join_pruning_report(facts: DataFrame, dim: DataFrame, key: str, bloom: DataFrame) -> DataFrame:
    """One row: facts and distinct fact keys in total, passing the filter, truly matching, and false positives.

    Facts are first counted per key; the filter test and the dimension
    lookup then run once per distinct key rather than once per fact.
    """
    from linetally.operators.joins import bounded_broadcast, dimension_keys

    per_key = facts.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    dim_keys, _ = bounded_broadcast(dimension_keys(dim, key).withColumn("matched", F.lit(True)))
    flagged = (per_key.join(dim_keys, key, "left")
               .select("n", F.coalesce(might_contain(key, bloom), F.lit(False)).alias("passed"),
                       F.coalesce(F.col("matched"), F.lit(False)).alias("matched")))

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    def keys_where(cond: Column) -> Column:
        return F.count_if(cond).cast("long")

    false_pass = F.col("passed") & ~F.col("matched")
    return flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("fact_rows"),
        F.count(F.lit(1)).cast("long").alias("fact_keys"),
        rows_where(F.col("passed")).alias("passed_rows"),
        keys_where(F.col("passed")).alias("passed_keys"),
        rows_where(F.col("matched")).alias("matched_rows"),
        keys_where(F.col("matched")).alias("matched_keys"),
        rows_where(false_pass).alias("false_rows"),
        keys_where(false_pass).alias("false_keys"))
