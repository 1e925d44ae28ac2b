"""Compare a job's result with its reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import datetime as dt
import glob
import importlib
import inspect
import os
import pkgutil
from decimal import Decimal

import duckdb

import ordersight.plans
import ordersight.sources


def reference_pairs():
    """(job name, job, SQL) for every plan job with a NAME_SQL constant beside it."""
    pairs = []
    modules = [f"ordersight.plans.{m.name}" for m in pkgutil.iter_modules(ordersight.plans.__path__)]
    modules += [f"ordersight.sources.{m.name}" for m in pkgutil.iter_modules(ordersight.sources.__path__)]
    for module_name in modules:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None and getattr(fn, "is_job", False) and fn.__module__ == module.__name__:
                pairs.append((name, fn, sql))
    return sorted(pairs, key=lambda p: p[0])


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, Decimal)):
        d = Decimal(value)
        return ("n", str(d.normalize()) if d == d.to_integral_value() else str(d.normalize()))
    if isinstance(value, float):
        return ("n", str(Decimal(repr(round(value, 6))).normalize()))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return ("s", str(value))


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same(spark_df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    a, b = normalise(got), normalise(expected)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:5]
