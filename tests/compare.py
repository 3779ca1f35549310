"""Comparison of query results as multisets of rows, with a tolerance for floats."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (float, Decimal)):
        return round(float(v), digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalize(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual, expected, digits: int = 6, rel: float = 1e-9) -> None:
    """Assert two row collections are equal as multisets; floats compared loosely."""
    a = normalize(actual, digits)
    e = normalize(expected, digits)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"width {ra} vs {re_}"
        if not all(_close(x, y, rel) for x, y in zip(ra, re_)):
            raise AssertionError(f"first difference: {ra} != {re_}")


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duckdb_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def duckdb_with_tables(data_dir: str, names=("provider_rows", "landing_events", "landing_files", "provider_years")):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{data_dir}/{n}.parquet')")
    return con
