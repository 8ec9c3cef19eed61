import datetime as dt

from pyspark.sql import functions as F

from linetally.functions.times import format_timestamp, parse_timestamp

TEXTS = ["2020-03-01T10:00:00.250", "2019-01-01T00:00:00.000", "2024-12-31T23:59:59.999",
         "2021-03-14T02:30:00.000", "2021-11-07T01:30:00.000", "1969-12-31T23:59:59.999"]


def test_parse_then_format_round_trips_in_any_session_zone(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS + ["2020-02-30T00:00:00.000", "2020-03-01T10:00:00", None]], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(format_timestamp(parse_timestamp("s"))).collect()]
            assert got == TEXTS + [None, None, None], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_parsed_instant_is_utc(spark):
    df = spark.createDataFrame([("2020-03-01T10:00:00.250",)], "s string")
    micros = df.select(F.unix_micros(parse_timestamp("s"))).first()[0]
    want = dt.datetime(2020, 3, 1, 10, 0, 0, 250000, tzinfo=dt.timezone.utc)
    assert micros == int(want.timestamp() * 1_000_000)
