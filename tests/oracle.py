"""Comparing a job's result with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import importlib
import math
import os
import pkgutil

import duckdb

import convene.plans
from convene.plans.sql import sql_for

DIGITS = 6


def find_job(name: str):
    """The job function called ``name`` in the ``convene.plans`` modules."""
    for info in pkgutil.iter_modules(convene.plans.__path__):
        if info.name.startswith("_") or info.name == "sql":
            continue
        mod = importlib.import_module(f"convene.plans.{info.name}")
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def duckdb_rows(sql: str, root: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [norm(r) for r in con.execute(sql).fetchall()]


def norm(v):
    """A comparable, hashable form: rounded floats, UTC timestamps, maps and structs as sorted items."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, DIGITS)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def _key(row):
    return repr(row)


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    if got_s != want_s:
        gs, ws = set(got_s), set(want_s)
        extra = [r for r in got_s if r not in ws][:5]
        missing = [r for r in want_s if r not in gs][:5]
        raise AssertionError(
            f"rows differ: got {len(got_s)}, want {len(want_s)}\nextra: {extra}\nmissing: {missing}"
        )


def check_job(spark, name: str, root: str) -> int:
    df = find_job(name)(spark, root)
    got = spark_rows(df)
    want = duckdb_rows(sql_for(name), root)
    assert_same_rows(got, want)
    return len(got)
