"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["trades", "trade_log", "feed_frames", "predictions", "daily_quotes", "watchlists", "model_store"]


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("l", tuple(norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def sort_key(v):
    if isinstance(v, tuple) and v and v[0] == "f":
        return ("f", round(v[1], 6))
    if isinstance(v, tuple) and v and v[0] == "l":
        return ("l", tuple(sort_key(x) for x in v[1]))
    if v is None:
        return ("~none",)
    return (type(v).__name__, str(v))


def close(a, b, tol=1e-6):
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == "f" and b[0] == "f":
        return abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]), abs(b[1]))
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(close(x, y, tol) for x, y in zip(a[1], b[1]))
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and {a[0], b[0]} == {"f"}:
        return False
    if isinstance(a, tuple) and a and a[0] == "f" and isinstance(b, int):
        return close(a, ("f", float(b)), tol)
    if isinstance(b, tuple) and b and b[0] == "f" and isinstance(a, int):
        return close(("f", float(a)), b, tol)
    return a == b


def assert_same(df, folder, sql, ordered=False, tol=1e-6):
    cols, expected = duck(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    exp = [tuple(norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got.sort(key=lambda r: tuple(sort_key(v) for v in r))
        exp.sort(key=lambda r: tuple(sort_key(v) for v in r))
    for g, e in zip(got, exp):
        assert all(close(a, b, tol) for a, b in zip(g, e)), (g, e)
    return len(got)
