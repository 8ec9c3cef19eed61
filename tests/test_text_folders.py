"""Counts over plain text files, and settings of saved filters."""

import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from linetally.operators import bloom
from linetally.plans import catalog_sql, champions, text_folders
from linetally.session import fresh_name
from tests.plain import dump, landed


def test_counts_of_text_files(spark, tmp_path):
    # Invented files; a carriage return is part of its line, and the last line has no line feed.
    player = "Ann,Club,20,GK,4,12.5,100,4.5,1%,7,1,{},0,1,1,0,0".format
    files = {"tags/a.txt": "x,Y\r\n\n y ,x", "tags/more/b.txt": "Y,a\tb\n", "players.csv": f"{player('Spain')}\n{player('Spain')}\n{player('spain')}",
             "comments/c.xml": "\n".join(dump({"UserId": "7", "CreationDate": "x"}, {"UserId": "07", "CreationDate": "x"})), "champions.csv": "Spain,1\nItaly,4\nCuba,x\n"}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    inputs = {"tags": str(tmp_path / "tags"), "comments": str(tmp_path / "comments"), "players": str(tmp_path / "players.csv"), "champions": str(tmp_path / "champions.csv")}
    found = text_folders.text_folder_counts(spark, inputs, str(tmp_path / "out"))
    assert {tuple(row) for row in found.collect()} == {
        ("tokens", "X", 2), ("tokens", "Y", 3), ("tokens", "", 1), ("tokens", "A\tB", 1), ("users", "7", 1), ("users", "07", 1),
        ("nationalities", "Spain", 2), ("champions", "Spain", 2), ("champions", "Italy", 0)}
    with pytest.raises(AnalysisException):
        text_folders.write_text_counts(spark, "tokens", inputs, str(tmp_path / "out" / "tokens"))


def test_loaded_tables_are_not_loaded_again(spark, sf0001):
    database = fresh_name("session")
    runs = [sorted(map(str, catalog_sql.loaded_tables_sql_session(spark, sf0001, database).collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    # An existing database is not read from the source again.
    assert sorted(map(str, catalog_sql.loaded_tables_sql_session(spark, "/nowhere", database).collect())) == runs[0]


def test_location_with_a_quote(spark, sf0001, tmp_path):
    assert catalog_sql.squad_external_table_load(spark, sf0001, str(tmp_path / "it's here")).count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filter_settings(spark, data_root, tmp_path, folder):
    source = os.path.join(data_root, folder)
    keys = {line.split(",")[0] for line in landed(source, "champion_files", "line")}
    facts = Counter(f[11] for line in landed(source, "squad_files", "line") if len(f := line.split(",")) > 11 and "A" <= f[11][:1] <= "Z")
    rows = champions.champion_filter_settings(spark, source, str(tmp_path)).collect()
    assert [(row["expected_items"], row["fpp"]) for row in rows] == [(20, 0.1), (100, 0.01), (1000, 0.001)]
    for i, row in enumerate(rows):
        assert (row["num_bits"], row["num_hashes"]) == bloom.bloom_size(row["expected_items"], row["fpp"])
        saved = bloom.load_bloom(spark, str(tmp_path / f"filter_{i}"))
        every = spark.createDataFrame([(key, n) for key, n in facts.items()], "key string, n long")
        passed = {key: n for key, n in bloom.bloom_filter_rows(every, "key", saved).collect()}
        false = {key: n for key, n in passed.items() if key not in keys}
        assert row["member_rows"] == sum(n for key, n in facts.items() if key in keys)
        assert (row["passed_rows"], row["false_keys"], row["false_rows"]) == (sum(passed.values()), len(false), sum(false.values()))
        assert len(false) <= 10 + 3 * row["fpp"] * len(facts.keys() - keys)


@pytest.mark.parametrize("setting", [(0, 0.1), (10, 0.0), (10, 1.0)])
def test_refused_settings_save_nothing(spark, sf0001, tmp_path, setting):
    with pytest.raises(ValueError):
        champions.champion_filter_settings(spark, sf0001, str(tmp_path / "filters"), [(20, 0.1), setting])
    assert not (tmp_path / "filters").exists()
