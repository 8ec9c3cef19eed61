import datetime as dt

from linetally.plans.comments import (
    activity_per_month_from_lines,
    parse_comment_lines,
    post_commenters_from_lines,
    rejected_from_parsed,
    rejected_lines,
    typed_comments,
    typed_from_parsed,
    user_activity_from_lines,
)

# A made-up comment dump for this test: prolog, wrapper, rows with missing
# attributes, an entity, a bad date, a cut-off row and stray text.
DUMP = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<comments>",
    '  <row Id="1" CreationDate="2020-03-01T10:00:00.250" UserId="2" />',
    '  <row Id="2" CreationDate="2020-01-15T08:30:00.000" UserId="2" Text="a &amp; b" />',
    '  <row Id="3" CreationDate="2021-06-30T23:59:59.999" UserId="10" />',
    '  <row Id="4" CreationDate="2020-02-02T02:02:02.002" />',
    '  <row Id="5" UserId="2" />',
    '  <row Id="6" CreationDate="not a date" UserId="10" />',
    '  <row Id="7" PostId="9" Score="x" CreationDate="2020-02-30T00:00:00.000" UserId=" 07 " />',
    '  <row Id="8" CreationDate="2020-05-05T05:05:05.005" UserId="" />',
    '  <row Id="9" PostId="1" Score="0" Text="cut sho',
    "stray text",
    "",
    "</comments>",
]


def _lines(spark):
    return spark.createDataFrame([("d.xml", i, line) for i, line in enumerate(DUMP)],
                                 "file string, offset bigint, line string")


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_user_activity_of_a_small_dump(spark):
    got = {r.user_id: (r.min_ts, r.max_ts, r.n) for r in user_activity_from_lines(_lines(spark)).collect()}
    assert got == {
        "10": (ts("2021-06-30T23:59:59.999"), ts("2021-06-30T23:59:59.999"), 2),
        "2": (ts("2020-01-15T08:30:00"), ts("2020-03-01T10:00:00.250"), 2),
        "07": (None, None, 1),
    }


def test_typed_table(spark):
    rows = {r.offset: r for r in typed_comments(_lines(spark)).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6, 7, 8, 9]
    assert rows[3].text == "a & b"
    assert rows[8].user_id == "07" and rows[8].score is None and rows[8].post_id == 9
    assert rows[8].created_at is None
    assert rows[9].user_id is None
    assert rows[5].user_id is None and rows[5].comment_id == 4


def test_rejected_lines(spark):
    got = sorted(r.offset for r in rejected_lines(_lines(spark)).collect())
    assert got == [10, 11]


def test_rows_and_rejects_never_share_a_line(spark):
    lines = _lines(spark)
    typed = {r.offset for r in typed_comments(lines).collect()}
    rejected = {r.offset for r in rejected_lines(lines).collect()}
    assert not typed & rejected
    assert len(typed) + len(rejected) + 4 == len(DUMP)


def test_commenters_per_post_of_a_small_dump(spark):
    got = {r.post_id: (r.comments, r.commenters) for r in post_commenters_from_lines(_lines(spark)).collect()}
    # Post 9's only row has user " 07 " (trimmed to "07"); the cut row of post 1 is no row.
    assert got == {"9": (1, 1)}
    # Made-up rows for this test: a repeated line, empty and absent users, an empty post.
    extra = spark.createDataFrame(
        [("e.xml", i, line) for i, line in enumerate([
            '<row Id="1" PostId="5" UserId="2" />',
            '<row Id="1" PostId="5" UserId="2" />',
            '<row Id="2" PostId="5" UserId="" />',
            '<row Id="3" PostId="5" />',
            '<row Id="4" PostId="5" UserId="3" />',
            '<row Id="5" PostId="" UserId="3" />'])],
        "file string, offset bigint, line string")
    got = {r.post_id: (r.comments, r.commenters) for r in post_commenters_from_lines(extra).collect()}
    assert got == {"5": (5, 2)}


def test_activity_per_month_of_a_small_dump(spark):
    got = {r.month: (r.comments, r.users, r.posts) for r in activity_per_month_from_lines(_lines(spark)).collect()}
    # Rows with a valid time only; the empty UserId of row 8 is no user.
    assert got == {"2020-01": (1, 1, 0), "2020-02": (1, 0, 0), "2020-03": (1, 1, 0),
                   "2020-05": (1, 0, 0), "2021-06": (1, 1, 0)}


def test_one_parse_gives_the_typed_table_and_the_quarantine(spark):
    lines = _lines(spark)
    parsed = parse_comment_lines(lines)
    assert {tuple(r) for r in typed_from_parsed(parsed).collect()} == {tuple(r) for r in typed_comments(lines).collect()}
    assert {tuple(r) for r in rejected_from_parsed(parsed).collect()} == {tuple(r) for r in rejected_lines(lines).collect()}
