"""Run DuckDB statements over landed tables and compare rows with Spark results."""

from __future__ import annotations

import datetime as dt

import duckdb

LANDED = ["comment_dumps", "squad_files", "champion_files", "tag_files"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def sort_key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], sorted((tuple(norm(v) for v in r) for r in res.fetchall()), key=sort_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, sorted((tuple(norm(v) for v in r) for r in df.collect()), key=sort_key)


def assert_same(df, source_dir: str, sql: str) -> None:
    got_cols, got = spark_rows(df)
    want_cols, want = duck_rows(source_dir, sql)
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols]
    assert len(got) == len(want)
    assert got == want
