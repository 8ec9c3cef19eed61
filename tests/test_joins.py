import pytest
from pyspark.sql import functions as F

from linetally.operators import bloom
from linetally.operators.joins import broadcast_semi_join_count, inner_join, repartition_join_count
from linetally.operators.aggregates import count_non_null
from linetally.plans.champions import dimension_from_lines
from linetally.plans.squads import facts_from_lines


def _inputs(spark):
    dim_lines = spark.createDataFrame(
        [("c", i, l) for i, l in enumerate(["Aa,1", "Bb,2", "Bb,3", "Cc,10", "Dd,4", "ee,5", "Ff,x", ""])],
        "file string, offset bigint, line string")
    keys = ["Aa", "Aa", "Bb", "Bb", "Bb", "Cc", "ee", "Zz"]
    fact_lines = spark.createDataFrame(
        [("s", i, ",".join(["p"] * 11 + [k] + ["0"] * 5)) for i, k in enumerate(keys)] + [("s", 99, "short,line")],
        "file string, offset bigint, line string")
    dim = dimension_from_lines(dim_lines).select("country", "wins")
    facts = facts_from_lines(fact_lines).withColumnRenamed("nationality", "country")
    return facts, dim


def test_semi_join(spark):
    facts, dim = _inputs(spark)
    got = {r.country: r.n for r in broadcast_semi_join_count(facts, dim, "country").collect()}
    assert got == {"Aa": 2, "Bb": 3, "Cc": 1}


def test_semi_join_without_broadcast(spark):
    facts, dim = _inputs(spark)
    got = {r.country: r.n for r in broadcast_semi_join_count(facts, dim, "country", max_broadcast_rows=1).collect()}
    assert got == {"Aa": 2, "Bb": 3, "Cc": 1}


def test_outer_join(spark):
    facts, dim = _inputs(spark)
    got = {r.country: (r.wins, r.n) for r in repartition_join_count(facts, dim, "country", "wins").collect()}
    assert got == {"Aa": (1, 2), "Bb": (3, 3), "Cc": (10, 1), "Dd": (4, 0), "ee": (5, 0)}


def test_bloom_join_equals_outer_join(spark):
    facts, dim = _inputs(spark)
    got = {r.country: r.n for r in bloom.bloom_join_count(facts, dim, "country").collect()}
    assert got == {"Aa": 2, "Bb": 3, "Cc": 1, "Dd": 0, "ee": 0}


def test_bloom_join_sizing(spark):
    facts, dim = _inputs(spark)
    want = {"Aa": 2, "Bb": 3, "Cc": 1, "Dd": 0, "ee": 0}
    with pytest.raises(ValueError, match="repartition_join_count"):
        bloom.bloom_join_count(facts, dim, "country", expected_items=10 ** 8)
    sized = bloom.bloom_join_count(facts, dim, "country", expected_items=5, fpp=0.001)
    assert {r.country: r.n for r in sized.collect()} == want


def test_stale_filter_raises(spark):
    facts, dim = _inputs(spark)
    stale = bloom.bloom_build(dim.where("country <> 'Aa'"), "country")
    with pytest.raises(Exception, match="does not cover"):
        bloom.bloom_join_count(facts, dim, "country", stale).collect()


def test_sql_style_inner_join_multiplies(spark):
    dim = spark.createDataFrame([("Aa", 1), ("Bb", 2), ("Bb", 3), ("Cc", 10), ("Dd", 4), ("ee", 5)], "country string, wins int")
    facts = spark.createDataFrame([(k,) for k in ["Aa", "Aa", "Bb", "Bb", "Bb", "Cc", "ee", "Zz", None]], "nationality string")
    joined = inner_join(dim, facts, "country", "nationality")
    got = {r.country: r.n for r in count_non_null(joined, "country", "nationality").collect()}
    assert got == {"Aa": 2, "Bb": 6, "Cc": 1, "ee": 1}


def test_strict_dimension_raises(spark):
    lines = spark.createDataFrame([("c", 0, "Aa,1"), ("c", 1, "Ff,x")], "file string, offset bigint, line string")
    with pytest.raises(Exception, match="not a key,number line"):
        dimension_from_lines(lines, strict=True).collect()


def test_broadcast_bound_counts_rows_and_bytes(spark):
    from pyspark.sql import functions as F

    from linetally.operators.joins import bounded_broadcast, fits_broadcast, row_bytes

    df = spark.createDataFrame([("a" * 9, 1), ("", 2), (None, 3)], "k string, v int")
    # Two fields: one word of null bits and a word each, plus 9 bytes rounded to 16.
    sizes = [r[0] for r in df.select(row_bytes(df)).collect()]
    assert sizes == [24 + 16, 24, 24]
    assert fits_broadcast(df, max_rows=3, max_bytes=88)
    assert not fits_broadcast(df, max_rows=3, max_bytes=87)
    assert not fits_broadcast(df, max_rows=2, max_bytes=10 ** 9)
    assert fits_broadcast(df.where(F.lit(False)))
    _, replicated = bounded_broadcast(df, max_rows=10, max_bytes=10)
    assert not replicated


def test_broadcast_bound_is_exact_over_many_partitions(spark):
    from linetally.operators.joins import fits_broadcast

    df = spark.range(1000).repartition(7)
    assert fits_broadcast(df, max_rows=1000)
    assert not fits_broadcast(df, max_rows=999)
    # Every row in one partition of eight: the cap still sees the 1001st row.
    skewed = spark.range(1001).repartition(8, F.lit(1))
    assert not fits_broadcast(skewed, max_rows=1000)
    assert fits_broadcast(skewed, max_rows=1001)


def test_champion_players_per_club(spark, tmp_path):
    from linetally.plans.champions import champion_players_per_club

    def squad(club, nat):
        return ",".join(["p", club] + ["0"] * 9 + [nat] + ["0"] * 5)

    # Made-up squads: one nationality on most lines, an empty club name, a
    # lower-case nationality, a short line, and a country without titles.
    squads = [squad("Reds", "Spain")] * 5 + [squad("Reds", "Italy"), squad("Blues", "Spain"),
                                             squad("", "Spain"), squad("Blues", "spain"),
                                             squad("Greens", "Narnia"), "short,line"]
    champs = ["Spain,1", "Italy,4", "Italy,4", "Chile,x"]
    spark.createDataFrame([("s", i, l) for i, l in enumerate(squads)], "file string, offset bigint, line string") \
        .write.parquet(str(tmp_path / "squad_files.parquet"))
    spark.createDataFrame([("c", i, l) for i, l in enumerate(champs)], "file string, offset bigint, line string") \
        .write.parquet(str(tmp_path / "champion_files.parquet"))
    got = {r.club: (r.n, r.countries) for r in champion_players_per_club(spark, str(tmp_path)).collect()}
    assert got == {"Reds": (6, 2), "Blues": (1, 1), "": (1, 1)}
