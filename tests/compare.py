"""Row-set comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per landed table, named after it."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, (_dt.datetime, _dt.date)):
        if isinstance(v, _dt.datetime) and v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6, check_names: bool = True):
    """The Spark DataFrame and the SQL result hold the same rows (as a bag)."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = normalized(res.fetchall(), digits)
    got = normalized(spark_df.collect(), digits)
    if check_names:
        assert spark_df.columns == names, f"columns differ:\n spark {spark_df.columns}\n sql   {names}"
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} sql {len(expected)}"
    diffs = [(g, e) for g, e in zip(got, expected) if g != e]
    if diffs:
        extra = [r for r in got if r not in set(expected)][:3]
        missing = [r for r in expected if r not in set(got)][:3]
        raise AssertionError(
            f"{len(diffs)} rows differ\n only in spark: {extra}\n only in sql: {missing}"
        )
