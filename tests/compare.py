"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["pet_sale_extract", "landing_csv_files", "extract_manifest"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.9g}")
    if isinstance(v, (int, decimal.Decimal)):
        return (2, f"{float(v):.9g}") if isinstance(v, decimal.Decimal) else (3, str(v))
    if isinstance(v, (datetime.date, datetime.datetime)):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, repr([_norm(x) for x in v]))
    return (6, str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> None:
    names, expected = duck_rows(folder, sql)
    assert df.columns == names, (df.columns, names)
    keep = [i for i, n in enumerate(names) if n not in ignore]
    got = [tuple(r[i] for i in keep) for r in df.collect()]
    want = [tuple(r[i] for i in keep) for r in expected]
    g, w = normalise(got), normalise(want)
    assert len(g) == len(w), (len(g), len(w))
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, bad[:5]
