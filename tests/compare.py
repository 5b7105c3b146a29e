"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        if v != v:
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(decimal.Decimal("0.0001"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(norm(x) for x in r) for r in df.select(*cols).collect()], cols


def rows_of_duck(con, sql, drop=()):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    keep = [i for i, c in enumerate(cols) if c not in drop]
    return [tuple(norm(r[i]) for i in keep) for r in rel.fetchall()], [cols[i] for i in keep]


def assert_same(df, base: str, sql: str, drop=()):
    got, gcols = rows_of_spark(df, drop)
    want, wcols = rows_of_duck(duck(base), sql, drop)
    assert gcols == wcols, f"columns differ: {gcols} vs {wcols}"
    g, w = Counter(got), Counter(want)
    if g != w:
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"missing {missing}; unexpected {extra}")
