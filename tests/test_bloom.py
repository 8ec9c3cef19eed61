import pytest
from pyspark.sql import functions as F

from linetally.operators import bloom


@pytest.mark.parametrize("n,p,m,k", [(7, 0.1, 33, 3), (7, 0.01, 67, 7), (100, 0.01, 958, 7),
                                     (1000, 0.01, 9585, 7), (7, 0.9, 1, 1)])
def test_sizing(n, p, m, k):
    assert bloom.bloom_size(n, p) == (m, k)


@pytest.mark.parametrize("n,p", [(0, 0.01), (10, 0.0), (10, 1.0), (-1, 0.5)])
def test_sizing_rejects_bad_parameters(n, p):
    with pytest.raises(ValueError):
        bloom.bloom_size(n, p)


def _bits_set(words):
    return sum(bin(w & (2 ** 64 - 1)).count("1") for w in words)


def test_members_pass_and_shape(spark):
    keys = spark.range(1000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"))
    f = bloom.bloom_build(keys, "key", 1000, 0.01)
    row = f.first()
    assert (row.num_bits, row.num_hashes, row.hash) == (9585, 7, bloom.HASH_FAMILY)
    assert len(row.bits) == (9585 + 63) // 64
    last = row.bits[-1] & (2 ** 64 - 1)
    assert last >> (9585 - 64 * (len(row.bits) - 1)) == 0
    assert 0 < _bits_set(row.bits) <= 7 * 1000
    assert bloom.bloom_filter_rows(keys, "key", f).count() == 1000


def test_false_positive_rate_near_target(spark):
    keys = spark.range(1000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"))
    f = bloom.bloom_build(keys, "key", 1000, 0.01)
    others = spark.range(200000).select(F.concat(F.lit("x"), F.col("id").cast("string")).alias("key"))
    rate = bloom.bloom_filter_rows(others, "key", f).count() / 200000
    assert 0.003 < rate < 0.02


def test_few_keys_give_tiny_false_positive_rate(spark):
    keys = spark.createDataFrame([(k,) for k in ["Brazil", "Chile", "", "Peru"]], "key string")
    f = bloom.bloom_build(keys, "key", 1000, 0.01)
    others = spark.range(200000).select(F.col("id").cast("string").alias("key"))
    assert bloom.bloom_filter_rows(others, "key", f).count() == 0
    assert bloom.bloom_filter_rows(keys, "key", f).count() == 4


def test_null_keys_never_pass(spark):
    keys = spark.createDataFrame([("a",), (None,)], "key string")
    f = bloom.bloom_build(keys, "key", 10, 0.01)
    assert [r.key for r in bloom.bloom_filter_rows(keys, "key", f).collect()] == ["a"]


def test_save_and_reload(spark, tmp_path):
    keys = spark.createDataFrame([("a",), ("b",)], "key string")
    f = bloom.bloom_build(keys, "key", 100, 0.01)
    path = str(tmp_path / "filter")
    bloom.save_bloom(f, path)
    again = bloom.load_bloom(spark, path)
    assert again.collect() == f.collect()
    with pytest.raises(Exception):
        bloom.save_bloom(f, path)


def test_foreign_hash_family_is_refused(spark):
    other = spark.createDataFrame([(64, 1, "md5", [0])], bloom.FILTER_SCHEMA)
    keys = spark.createDataFrame([("a",)], "key string")
    with pytest.raises(ValueError, match="hash"):
        bloom.bloom_filter_rows(keys, "key", other)


def _md5_positions(key: str, m: int, k: int) -> set[int]:
    import hashlib

    digest = hashlib.md5(key.encode("utf-8")).hexdigest()
    h1, h2 = int(digest[:8], 16), int(digest[8:16], 16)
    return {(h1 + i * h2) % m for i in range(k)}


def test_md5_filter_sets_exactly_the_brute_force_bits(spark):
    keys = ["Spain", "Brazil", "", " Italy", "Côte d'Ivoire", "Brazil", "x" * 300]
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "country string")
    f = bloom.bloom_build(df, "country", expected_items=50, fpp=0.001, hash="md5").first()
    assert f.hash == bloom.HASH_FAMILIES["md5"]
    m, k = f.num_bits, f.num_hashes
    want = set().union(*[_md5_positions(key, m, k) for key in set(keys)])
    got = {64 * w + j for w, word in enumerate(f.bits) for j in range(64) if (word >> j) & 1}
    assert got == want
    probe = spark.createDataFrame([(k,) for k in keys + ["Narnia"]], "country string")
    kept = {r.country for r in bloom.bloom_filter_rows(probe, "country", spark.createDataFrame([f])).collect()}
    assert set(keys) <= kept


def test_unknown_hash_family_is_refused(spark):
    df = spark.createDataFrame([("a",)], "country string")
    with pytest.raises(ValueError, match="unknown hash family"):
        bloom.bloom_build(df, "country", hash="crc32")


def test_no_stranger_shares_all_positions_of_a_member(spark):
    keys = spark.range(20).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"))
    f = bloom.materialize(bloom.bloom_build(keys, "key", 1000, 0.01))
    # (set bits / m)^k is below 1e-12 here; a rate of 1e-7 would pass two strangers on average.
    others = spark.range(20_000_000).select(F.col("id").cast("string").alias("key"))
    assert bloom.bloom_filter_rows(others, "key", f).count() == 0
