"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from ledgerloom.sources.tables import SCHEMAS

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        d = v - _EPOCH
        return ("ts", d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v == int(v) and abs(v) < 2 ** 53:
            return int(v)
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, base_dir: str, params: dict | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/New_York'")
    for name in SCHEMAS:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    out = []
    for r in rows:
        out.append(tuple(norm(_duck_value(x)) for x in r))
    return sorted(out, key=repr)


def _duck_value(x):
    # DuckDB returns MAP values as dicts and STRUCT values as dicts too.
    if isinstance(x, dict) and set(x) == {"key", "value"}:
        return dict(zip(x["key"], x["value"]))
    if isinstance(x, dict) and all(isinstance(k, str) for k in x):
        return tuple(_duck_value(v) for v in x.values())
    if isinstance(x, dict):
        return {k: _duck_value(v) for k, v in x.items()}
    if isinstance(x, list):
        return [_duck_value(v) for v in x]
    return x


def assert_same(df, sql: str, base_dir: str):
    got = spark_rows(df)
    want = duck_rows(sql, base_dir)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nextra: {extra}\nmissing: {missing}")
