"""Compare a Spark result with the rows a DuckDB statement returns over the same files."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import duckdb

from marketlens import schema


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in schema.TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return (0,)
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, Decimal):
        return (1, v.normalize() if v == v else v)
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (1, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (dt.datetime, dt.date, str, int, bool, bytes, bytearray)):
        return (1, v)
    return (1, v)


def normalise(rows, json_cols=()) -> list[tuple]:
    out = []
    for r in rows:
        vals = list(r)
        for i in json_cols:
            if vals[i] is not None:
                vals[i] = json.loads(vals[i])
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=repr)


def assert_matches_sql(df, sql: str, folder: str, json_cols: tuple[str, ...] = ()):
    cols, expected = duckdb_rows(sql, folder)
    assert df.columns == cols, f"columns differ: {df.columns} != {cols}"
    idx = [cols.index(c) for c in json_cols]
    got = normalise([tuple(r) for r in df.collect()], idx)
    want = normalise(expected, idx)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
