"""Compare a Spark job with its reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def data_dir() -> str:
    """The folder that holds the test tables ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``."""
    return os.environ["TEST_DATA_DIR"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == datetime.time(0) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel=1e-9, abs_=1e-9):
    """Same columns (names and order), same rows matched by key, values equal within tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))

    def keyed(df):
        rows = {}
        for rec in df.to_dict("records"):
            k = tuple(_norm(rec[c]) for c in key)
            assert k not in rows, f"duplicate key {k}"
            rows[k] = rec
        return rows

    g, e = keyed(got), keyed(expected)
    assert set(g) == set(e), (list(set(g) - set(e))[:5], list(set(e) - set(g))[:5])
    bad = []
    for k, rec in e.items():
        for c in expected.columns:
            a, b = _norm(g[k][c]), _norm(rec[c])
            if not _close(a, b, rel, abs_):
                bad.append((k, c, a, b))
    assert not bad, bad[:10]
