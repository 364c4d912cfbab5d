"""Row-set comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as _dt
import decimal
import math


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (_dt.date, _dt.datetime)):
        return value.isoformat()
    return value


def sort_key(row):
    key = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 6)
        key.append((v is None, str(type(v)), v if v is not None else 0))
    return tuple(key)


def spark_rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=sort_key)


def duck_rows(con, sql):
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=sort_key)


def same_value(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, con, sql):
    names = [d[0] for d in con.execute(sql).description]
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w) and all(same_value(a, b) for a, b in zip(g, w)), f"row {i}: {g} != {w}"
