"""The small operators the jobs are built from, each on a hand-made input with odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from linetally.functions.times import format_summary
from linetally.functions.tokens import normalize_token
from linetally.functions.xmlrows import scan_xml_rows
from linetally.operators.aggregates import count_by_field, min_max_count
from linetally.operators.sets import tagged_union


def test_scan_xml_rows_keeps_only_rows(spark):
    # A made-up dump: declaration, wrapper, an entity, an empty and a missing
    # attribute, a row with text content, a cut-off row and another element.
    lines = [
        '<?xml version="1.0"?>',
        "<comments>",
        '<row Id="1" Text="a &lt;b&gt; &amp; c" />',
        '<row Id="2" Text="" />',
        '  <row Id=" 3 " />  ',
        '<row Id="4">body</row>',
        '<row Id="5" Text="cut',
        '<post Id="6" />',
        "</comments>",
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "offset bigint, line string")
    got = {r.offset: (r.Id, r.Text) for r in scan_xml_rows(df, ["Id", "Text"], "line", ("offset",)).collect()}
    assert got == {2: ("1", "a <b> & c"), 3: ("2", ""), 4: ("3", None), 5: ("4", None)}


def test_count_by_field_applies_the_capital_rule(spark):
    lines = ["x,Alpha", "y,Alpha", "z,alpha", "w, Alpha", "short", "v,", "u,Beta,extra", "t,Élan"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = {r.club: r.n for r in count_by_field(df, 1, "club").collect()}
    assert got == {"Alpha": 2, "Beta": 1}


def test_min_max_count_ignores_null_times_but_counts_them(spark):
    t = dt.datetime
    rows = [("7", t(2020, 1, 2)), ("7", None), ("07", t(2019, 5, 5)), ("7", t(2021, 3, 4)), ("x", None)]
    df = spark.createDataFrame(rows, "key string, ts timestamp")
    got = {r.key: (r.min_ts, r.max_ts, r.n) for r in min_max_count(df, "key", "ts").collect()}
    assert got == {"7": (t(2020, 1, 2), t(2021, 3, 4), 3), "07": (t(2019, 5, 5), t(2019, 5, 5), 1),
                   "x": (None, None, 1)}


def test_tagged_union_is_a_bag_with_origins(spark):
    dim = spark.createDataFrame([("A", 1), ("A", 1)], "key string, value int")
    facts = spark.createDataFrame([("A",), (None,)], "key string").withColumn("value", F.lit(None).cast("int"))
    got = sorted((tuple(r) for r in tagged_union([("dimension", dim), ("fact", facts)]).collect()),
                 key=lambda r: (r[0], r[1] or ""))
    assert got == [("dimension", "A", 1), ("dimension", "A", 1), ("fact", None, None), ("fact", "A", None)]


def test_normalize_token(spark):
    words = [" straße\t", "\x00a b\x1f", "ǆ", "", "   ", "x\u00a0"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(normalize_token("w")).collect()]
    # Only U+0000..U+0020 are stripped; a no-break space stays.
    assert got == ["STRASSE", "A B", "Ǆ", "", "", "X\u00a0"]


def test_format_summary_renders_utc_milliseconds(spark):
    spark_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("""SELECT TIMESTAMP '1969-12-31 23:59:59.5 UTC' AS lo,
                                 CAST(NULL AS TIMESTAMP) AS hi, 3L AS n""")
        assert df.select(format_summary("lo", "hi", "n")).first()[0] == "1969-12-31T23:59:59.500\t\t3"
    finally:
        spark.conf.set("spark.sql.session.timeZone", spark_tz)


def test_utc_month_ignores_the_session_zone(spark):
    from linetally.functions.times import utc_month

    spark_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.sql("""SELECT TIMESTAMP '2020-01-31 23:30:00 UTC' AS a,
                                     TIMESTAMP '1969-12-31 23:59:59.999 UTC' AS b, CAST(NULL AS TIMESTAMP) AS c""")
            assert tuple(df.select(utc_month("a"), utc_month("b"), utc_month("c")).first()) == ("2020-01", "1969-12", None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", spark_tz)
