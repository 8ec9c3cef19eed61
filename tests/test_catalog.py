import os

import pytest

from linetally.session import fresh_name
from linetally.sources.catalog import load_external_table, load_managed_table
from linetally.sources.landed import lines_to_columns


def _rows(spark, lines, cols):
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    return lines_to_columns(df, cols)


def test_managed_round_trip_keeps_text_and_appends(spark):
    lines = ["Brazil,6", "Norway, 5", "Peru", "Scotland,1,extra", ',"q"', "  ,x"]
    rows = _rows(spark, lines, ["country", "wins"])
    db = fresh_name("t")
    first = sorted(load_managed_table(spark, rows, db, "champions", ["country", "wins"]).collect(), key=str)
    want = sorted([("Brazil", "6"), ("Norway", " 5"), ("Peru", None), ("Scotland", "1"), (None, '"q"'), ("  ", "x")], key=str)
    assert [tuple(r) for r in first] == want
    again = load_managed_table(spark, rows, db, "champions", ["country", "wins"])
    assert again.count() == 2 * len(lines)


def test_external_table_needs_location_and_outlives_drop(spark, tmp_path):
    rows = _rows(spark, ["a,b", "c,d"], ["x", "y"])
    db = fresh_name("t")
    with pytest.raises(ValueError):
        load_external_table(spark, rows, db, "ext", ["x", "y"], "")
    loc = str(tmp_path / "ext")
    got = load_external_table(spark, rows, db, "ext", ["x", "y"], loc)
    assert sorted(tuple(r) for r in got.collect()) == [("a", "b"), ("c", "d")]
    spark.sql(f"DROP TABLE `{db}`.`ext`")
    assert any(p.startswith("part-") for p in os.listdir(loc))
    spark.sql(f"CREATE TABLE `{db}`.`ext2` (x STRING, y STRING) USING csv "
              f"OPTIONS ('sep' ',', 'escape' '\"') LOCATION '{loc}'")
    assert sorted(tuple(r) for r in spark.table(f"`{db}`.`ext2`").collect()) == [("a", "b"), ("c", "d")]


def test_carriage_return_stays_inside_a_value(spark):
    rows = _rows(spark, ["a\rb,c", "d,e\r"], ["x", "y"])
    got = sorted(tuple(r) for r in load_managed_table(spark, rows, fresh_name("t"), "cr", ["x", "y"]).collect())
    assert got == [("a\rb", "c"), ("d", "e\r")]


def test_statements_over_tables_loaded_once(spark, sf001):
    from linetally.plans import catalog_sql

    database = catalog_sql.load_tables(spark, sf001)
    before = {row.namespace for row in spark.sql("SHOW DATABASES").collect()}
    counts = {row.country: row.n for row in catalog_sql.champion_players_sql(spark, sf001, database=database).collect()}
    hinted = catalog_sql.champion_players_sql_hinted(spark, sf001, database=database)
    rows = catalog_sql.champion_player_rows(spark, sf001, database=database)
    by_nationality = catalog_sql.nationality_counts_sql(spark, sf001, database=database)
    assert {row.country: row.n for row in hinted.collect()} == counts
    assert rows.count() == sum(counts.values())
    assert {row.nationality for row in by_nationality.collect()} >= set(counts)
    assert catalog_sql.squad_preview(spark, sf001, database=database).count() == catalog_sql.PREVIEW_ROWS
    assert {row.namespace for row in spark.sql("SHOW DATABASES").collect()} == before
