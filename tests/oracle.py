"""Compare a Spark result with a SELECT run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_matches(df, folder: str, sql: str) -> None:
    cols, expected = duck_rows(folder, sql)
    got = df.collect()
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    g, e = normalized(got), normalized(expected)
    assert len(g) == len(e), f"{len(g)} rows against {len(e)} expected"
    for a, b in zip(g, e):
        assert a == b, f"first difference: {a} != {b}"
