import pytest

from linetally.operators.joins import hinted_join_count
from linetally.operators.ordering import limit_rows, sort_by_key
from linetally.operators.rows import filter_capitalized, filter_required, project_keyed_int
from linetally.plans.squads import facts_from_lines
from linetally.sources.landed import scan_delimited, scan_lines


def test_project_keyed_int(spark):
    lines = spark.createDataFrame([(l,) for l in ["Aa,1", "Bb, 5", "Cc,x", "Dd", "", "Ee,2,extra", "Ff,-1"]], "line string")
    got = sorted(tuple(r) for r in project_keyed_int(lines).collect())
    assert got == [("Aa", 1), ("Bb", 5), ("Ee", 2), ("Ff", -1)]
    with pytest.raises(Exception, match="not a key,number line"):
        project_keyed_int(lines, strict=True).collect()


def test_strict_facts_raise_on_short_lines(spark):
    good = ",".join(["x"] * 11 + ["Spain"] + ["0"] * 5)
    lines = spark.createDataFrame([(good,), ("",), ("a,b,c",)], "line string")
    assert [r.nationality for r in facts_from_lines(lines).collect()] == ["Spain"]
    with pytest.raises(Exception, match="short squad line"):
        facts_from_lines(lines, strict=True).collect()
    ok = spark.createDataFrame([(good,), ("",)], "line string")
    assert facts_from_lines(ok, strict=True).count() == 1


def test_row_filters(spark):
    df = spark.createDataFrame([("Spain", "1"), ("spain", None), (None, "2")], "k string, v string")
    assert [r.k for r in filter_capitalized(df, "k").collect()] == ["Spain"]
    assert [r.k for r in filter_required(df, ["k", "v"]).collect()] == ["Spain"]


@pytest.mark.parametrize("side", ["left", "right"])
def test_hinted_join_count_either_side(spark, side):
    dim = spark.createDataFrame([("Aa", 1), ("Bb", 2), ("Bb", 3), ("Cc", 10)], "country string, wins int")
    facts = spark.createDataFrame([(k,) for k in ["Aa", "Aa", "Bb", "Cc", "Zz", None]], "nationality string")
    got = {r.country: r.n for r in hinted_join_count(dim, facts, "country", "nationality", side).collect()}
    assert got == {"Aa": 2, "Bb": 2, "Cc": 1}


def test_hinted_join_same_key_names(spark):
    a = spark.createDataFrame([("x",), ("y",)], "k string")
    b = spark.createDataFrame([("x",), ("x",)], "k string")
    assert {r.k: r.n for r in hinted_join_count(a, b, "k", "k").collect()} == {"x": 2}


def test_scan_lines_keeps_blank_lines(spark, tmp_path):
    path = tmp_path / "in.txt"
    path.write_text("a,b\n\n c \n", encoding="utf-8")
    assert [r.line for r in scan_lines(spark, str(path)).collect()] == ["a,b", "", " c "]


def test_scan_delimited_plain_fields(spark, tmp_path):
    path = tmp_path / "in.csv"
    # A made-up quoted name with a comma inside, which shifts the later fields.
    path.write_text('country,wins\n"Smith, J",3\n a , 5\n', encoding="utf-8")
    rows = [tuple(r) for r in scan_delimited(spark, str(path), ["c", "w"]).collect()]
    assert rows == [("country", "wins"), ('"Smith', ' J"'), (" a ", " 5")]
    rows = [tuple(r) for r in scan_delimited(spark, str(path), ["c", "w"], header=True).collect()]
    assert rows == [('"Smith', ' J"'), (" a ", " 5")]


def test_sort_and_limit(spark):
    df = spark.createDataFrame([(k,) for k in ["b", "10", "2", "a"]], "k string")
    assert [r.k for r in sort_by_key(df, "k").collect()] == ["10", "2", "a", "b"]
    assert [r.k for r in limit_rows(df, 2, ["k"]).collect()] == ["10", "2"]
    assert limit_rows(df, 3).count() == 3


def test_number_lines_matches_sorted_positions(spark):
    from pyspark.sql import functions as F

    from linetally.operators.ordering import number_lines

    df = spark.range(2000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 3).cast("int").alias("f"))
    got = {(r.f, r.k): r.line_no for r in number_lines(df.repartition(7), ["k"], within=["f"]).collect()}
    for f in range(3):
        keys = sorted(k for (g, k) in got if g == f)
        assert [got[(f, k)] for k in keys] == list(range(1, len(keys) + 1))
    overall = {r.k: r.line_no for r in number_lines(df, ["k"]).collect()}
    assert [overall[k] for k in sorted(overall)] == list(range(1, 2001))


def test_number_lines_with_a_hot_key_and_ties(spark):
    from pyspark.sql import functions as F

    from linetally.operators.ordering import number_lines

    # A third of the rows share one key; the rest tie in small groups.  The
    # round-robin shuffle upstream gives no fixed row order within tasks.
    df = (spark.range(3000)
          .select(F.when(F.col("id") % 3 == 0, F.lit("hot"))
                  .otherwise((F.col("id") % 50).cast("string")).alias("k"), "id")
          .repartition(9))
    rows = number_lines(df, ["k"]).collect()
    assert sorted(r.line_no for r in rows) == list(range(1, 3001))
    by_line = [r.k for r in sorted(rows, key=lambda r: r.line_no)]
    assert by_line == sorted(by_line)
