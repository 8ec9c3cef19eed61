"""Cohorts, tag rules and player values against plain loops."""

import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from linetally.plans import player_values, tag_rules, users
from tests.plain import comments, dump, landed, lines_table, tags, time


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohorts_on_tables(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    months = defaultdict(set)
    for row in comments(landed(source, "comment_dumps", "line")):
        at = time(row.get("CreationDate"))
        if row.get("UserId") and at:
            months[row["UserId"]].add(at.year * 12 + at.month - 1)
    counts = Counter((min(own), month - min(own)) for own in months.values() for month in own)
    expected = {(f"{first // 12:04}-{first % 12 + 1:02}", since, n, counts[first, 0]) for (first, since), n in counts.items()}
    assert {tuple(row) for row in users.user_retention_cohorts(spark, source).collect()} == expected


def test_cohorts_of_made_up_users(spark):
    rows = [{"UserId": user, "CreationDate": day + "T00:00:00.000"} for user, day in
            [("7", "2019-12-31"), ("7", "2020-01-01"), ("7", "2020-01-02"), ("07", "2019-12-01"), ("b", "2020-01-31"), ("b", "2021-01-01")]]
    found = users.cohorts_from_lines(lines_table(spark, dump(*rows, {"UserId": "c", "CreationDate": ""})))
    assert {tuple(row) for row in found.collect()} == {("2019-12", 0, 2, 2), ("2019-12", 1, 1, 2), ("2020-01", 0, 1, 1), ("2020-01", 12, 1, 1)}


def plain_rules(lines, min_support):
    """Every rule, by extending frequent sets one token at a time."""
    baskets = [basket for line in lines if (basket := frozenset(tags(line)) - {""})]
    holders = defaultdict(set)
    for i, basket in enumerate(baskets):
        for token in basket:
            holders[frozenset([token])].add(i)
    level = {own: held for own, held in holders.items() if len(held) >= min_support * len(baskets)}
    single, count = dict(level), {}
    while level:
        count |= {own: len(held) for own, held in level.items()}
        level = {a | b: held for a, of_a in level.items() for b, of_b in single.items()
                 if not b <= a and len(held := of_a & of_b) >= min_support * len(baskets)}
    return {(",".join(sorted(own - {b}, key=str.encode)), b): (n, n / count[own - {b}], n / count[own - {b}] / (count[frozenset([b])] / len(baskets)))
            for own, n in count.items() if len(own) > 1 for b in own}


def assert_rules(found, expected):
    found = {(row["antecedent"], row["consequent"]): tuple(row)[2:] for row in found.collect()}
    assert set(found) == set(expected)
    for rule, values in expected.items():
        assert found[rule] == pytest.approx(values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tag_rules_on_tables(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    assert_rules(tag_rules.tag_association_rules(spark, source), plain_rules(landed(source, "tag_files", "line"), 0.005))


def test_rules_of_made_up_lines(spark):
    lines = ["a,b,c", "A , b", "c,a,a,b", ",,", "", " , ", "d", "b,é,z", "B,É,Z,a"]
    assert ("A,B", "C") in plain_rules(lines, 0.3)
    assert_rules(tag_rules.rules_from_lines(lines_table(spark, lines), 0.3), plain_rules(lines, 0.3))
    assert tag_rules.rules_from_lines(lines_table(spark, [",", ""])).count() == 0


def plain_number(text, point=False):
    text = text.strip(" \t\n\v\f\r")
    digits = text.replace(".", "", 1) if point and text[:1] != "." and text[-1:] != "." else text if point else text[text[:1] in ("+", "-"):]
    return float(text) if digits.isascii() and digits.isdigit() else math.nan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_player_values_on_tables(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    rows = {}
    for file, offset, line in landed(source, "squad_files", "file", "offset", "line"):
        f = line.split(",")
        if len(f) == 17:
            value, age, views, points = plain_number(f[5], True), *map(plain_number, (f[2], f[6], f[9]))
            if value > 0 and views > 0 and not math.isnan(age + points):
                rows[file, offset] = (f[0], f[1], value, [1, age, age * age, math.log(views), points])
    x, y = np.array([row[3] for row in rows.values()]), np.log([row[2] for row in rows.values()])
    expected = dict(zip(rows, np.exp(x @ np.linalg.lstsq(x / abs(x).max(0), y, rcond=None)[0].__truediv__(abs(x).max(0)))))
    found = {(row["file"], row["offset"]): row for row in player_values.player_value_estimate(spark, source).collect()}
    assert set(found) == set(rows)
    for key, row in found.items():
        assert (row["name"], row["club"], row["market_value"]) == rows[key][:3]
        assert row["expected_value"] == pytest.approx(expected[key], rel=1e-6)
    assert np.mean([math.log(row["market_value"] / row["expected_value"]) for row in found.values()]) == pytest.approx(0, abs=1e-9)


def test_player_values_of_few_lines(spark):
    # Invented players; with fewer lines than factors the fit is exact.
    line = "Ann,Club,{},GK,4, 12.5 ,{},4.5,1%,{},1,Spain,0,1,1,0,0".format
    lines = [line(20, 100, 7), line(30, " 50", -3), line("x", 1, 1), line(20, 0, 1), "short,line", line(1, 2, 3) + ",more"]
    found = player_values.values_from_lines(lines_table(spark, lines)).collect()
    assert sorted(row["offset"] for row in found) == [0, 1]
    assert [row["expected_value"] for row in found] == pytest.approx([12.5, 12.5])
    assert player_values.values_from_lines(lines_table(spark, ["short"])).count() == 0
