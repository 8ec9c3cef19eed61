from linetally.functions.fields import field_count, is_blank, is_capitalized, parse_int, project_field
from linetally.operators.ordering import file_for_initial


def test_capital_rule_and_fields(spark):
    df = spark.createDataFrame([("Spain",), ("spain",), (" Spain",), ("",), ("Éire",), (None,), ("K",)], "v string")
    got = [r[0] for r in df.select(is_capitalized("v")).collect()]
    assert got == [True, False, False, False, False, False, True]


def test_parse_int(spark):
    df = spark.createDataFrame([(v,) for v in ["5", " 5", "-1", "+5", "x", "5.0", "", "99999999999", None]], "v string")
    got = [r[0] for r in df.select(parse_int("v")).collect()]
    assert got == [5, 5, -1, 5, None, None, None, None, None]


def test_project_field_and_count(spark):
    df = spark.createDataFrame([("a,b,c",), ("",), ("a,",)], "line string")
    rows = df.select(project_field("line", 1).alias("f"), field_count("line").alias("c"), is_blank("line").alias("b")).collect()
    assert [(r.f, r.c, r.b) for r in rows] == [("b", 3, False), (None, 1, True), ("", 2, False)]


def test_file_for_initial(spark):
    df = spark.createDataFrame([(k,) for k in ["Argentina", "Kenya", "Latvia", "Zambia", "Éire", "spain"]], "k string")
    two = [r[0] for r in df.select(file_for_initial("k", 2)).collect()]
    three = [r[0] for r in df.select(file_for_initial("k", 3)).collect()]
    assert two == [1, 1, 0, 0, 0, 0]
    assert three == [1, 1, 2, 2, 0, 0]
