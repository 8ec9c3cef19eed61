"""Seeded properties: join strategies agree, and results do not depend on partitioning."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linetally.operators import bloom
from linetally.operators.aggregates import word_count
from linetally.operators.joins import broadcast_semi_join_count, hinted_join_count, repartition_join_count

KEYS = st.sampled_from(["Aa", "Bb", "Cc", "Dd", "Ee", "Ff", "gg", "Hh", ""])
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(dim_keys=st.sets(KEYS, min_size=1, max_size=6), facts=st.lists(KEYS, max_size=40), parts=st.integers(1, 5))
def test_join_strategies_agree(spark, dim_keys, facts, parts):
    dim = spark.createDataFrame([(k, i) for i, k in enumerate(sorted(dim_keys))], "country string, wins int")
    fact_df = spark.createDataFrame([(k,) for k in facts] or [("zz",)], "country string").repartition(parts)
    if not facts:
        fact_df = fact_df.where("country <> 'zz'")
    want = Counter(k for k in facts if k in dim_keys)
    semi = {r.country: r.n for r in broadcast_semi_join_count(fact_df, dim, "country").collect()}
    outer = {r.country: r.n for r in repartition_join_count(fact_df, dim, "country").collect()}
    pruned = {r.country: r.n for r in bloom.bloom_join_count(fact_df, dim, "country").collect()}
    hinted = {r.country: r.n for r in hinted_join_count(dim, fact_df, "country", "country").collect()}
    assert semi == dict(want)
    assert outer == {k: want.get(k, 0) for k in dim_keys}
    assert pruned == outer
    assert hinted == dict(want)


@SETTINGS
@given(lines=st.lists(st.text(alphabet="ab ,ßA\t", max_size=12), max_size=30), parts=st.integers(1, 6))
def test_word_count_ignores_partitioning(spark, lines, parts):
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    one = {r.token: r.n for r in word_count(df.coalesce(1)).collect()}
    many = {r.token: r.n for r in word_count(df.repartition(parts)).collect()}
    assert one == many
