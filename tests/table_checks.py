"""Test-data folders, and a DuckDB cross-check of a DataFrame against a
reference SQL statement."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
from pyspark.sql import Row


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in `folder`."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    """Compare two row lists as bags (or in order), floats to 6 places."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"{x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-6 * max(1.0, abs(u), abs(v)), f"{x} vs {y}"
            else:
                assert u == v, f"{x} vs {y}"


def check_against_sql(spark, df, sql: str, folder: str, ordered: bool = False):
    """Run `sql` in DuckDB over `folder` and compare with DataFrame `df`."""
    con = duck_views(folder)
    duck = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert names == df.columns, f"columns {df.columns} != {names}"
    assert_same_rows([tuple(r) for r in df.collect()], duck, ordered=ordered)
